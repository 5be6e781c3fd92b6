"""Raw CSV deliveries, one row per physical line, into typed passenger rows.

The lines of one file form one CSV document whose first line is its header.
Parsing is a handful of JVM regular expressions per line, so it runs in
whole-stage code generation on any number of files.  Each data line is
joined to its file's header (one row per file, small next to the lines),
split at commas outside double quotes, and typed by column name.  Lines that
cannot be read carry a reason instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field: quoted (a doubled quote stands for one quote) or unquoted
# (not starting with a quote, no comma).  Possessive quantifiers keep long
# quoted fields off the stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = r'(?:[^,"][^,]*)?'
_FIELD = rf"(?:{_QUOTED}|{_PLAIN})"
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*\z"
# Every field follows a comma once one is put in front of the line, so no
# match is empty.
_EACH_FIELD = rf",({_FIELD})"

# Values that stand for a missing field.
MISSING_MARKERS = ("", "NA")

# Output columns with their types; integer and decimal ones are checked.
PASSENGER_FIELDS = [
    ("PassengerId", "passenger_id", "bigint"),
    ("Survived", "survived", "int"),
    ("Pclass", "pclass", "int"),
    ("Name", "name", "string"),
    ("Sex", "sex", "string"),
    ("Age", "age", "double"),
    ("SibSp", "sibsp", "int"),
    ("Parch", "parch", "int"),
    ("Ticket", "ticket", "string"),
    ("Fare", "fare", "double"),
    ("Cabin", "cabin", "string"),
    ("Embarked", "embarked", "string"),
]
REQUIRED = ("passenger_id", "pclass", "name")
PARSED_COLUMNS = ["line_id", "file_name"] + [f[1] for f in PASSENGER_FIELDS]
QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "line", "reason"]


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop a trailing carriage return, and a byte-order mark on line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, r"^\x{FEFF}", "")).otherwise(no_cr)


def split_fields(text: Column) -> Column:
    """Raw fields of a well-formed line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_EACH_FIELD), 1)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header's column names."""
    first = lines.where(F.col("line_no") == 1)
    return first.select(
        F.col("file_name").alias("_hf"),
        split_fields(clean_line(F.col("line"), F.col("line_no"))).alias("_cols"))


def classify_lines(lines: DataFrame, header_table: DataFrame | None = None) -> DataFrame:
    """Every data line with its typed fields and ``reason`` (NULL when readable).

    Headers and blank lines are left out.  ``labelled_file`` tells whether the
    file's header has a ``Survived`` column.  Reasons, first match wins:
    ``unclosed_quote``, ``field_count``, ``bad_number``, ``missing_required``.
    """
    hdr = header_table if header_table is not None else headers(lines)
    text = clean_line(F.col("line"), F.col("line_no"))
    data = (lines.where(F.col("line_no") > 1)
                 .withColumn("_t", text)
                 .where(F.col("_t") != ""))
    j = data.join(hdr, data["file_name"] == hdr["_hf"], "inner")
    j = j.withColumn("_ok", F.col("_t").rlike(_WELL_FORMED))
    j = j.withColumn("_raw", F.when(F.col("_ok"), split_fields(F.col("_t"))))

    typed, bad_number = [], []
    for header, out, kind in PASSENGER_FIELDS:
        pos = F.array_position(F.col("_cols"), F.lit(header))
        raw = F.when(pos > 0, F.try_element_at(F.col("_raw"), pos.cast("int")))
        val = _unquote_expr(raw)
        if kind == "string":
            typed.append(val.alias(out))
        else:
            conv = val.try_cast(kind)
            bad_number.append(val.isNotNull() & conv.isNull())
            typed.append(conv.alias(out))
    j = j.select("line_id", "file_name", "line_no", "line", "_ok",
                 F.array_contains(F.col("_cols"), "Survived").alias("labelled_file"),
                 F.size("_raw").alias("_nf"), F.size("_cols").alias("_nh"),
                 *typed, *[b.alias(f"_bad{i}") for i, b in enumerate(bad_number)])
    any_bad = F.lit(False)
    for i in range(len(bad_number)):
        any_bad = any_bad | F.col(f"_bad{i}")
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    reason = (F.when(~F.col("_ok"), F.lit("unclosed_quote"))
               .when(F.col("_nf") != F.col("_nh"), F.lit("field_count"))
               .when(any_bad, F.lit("bad_number"))
               .when(missing, F.lit("missing_required")))
    return j.withColumn("reason", reason).drop(
        "_ok", "_nf", "_nh", *[f"_bad{i}" for i in range(len(bad_number))])


def _unquote_expr(raw: Column) -> Column:
    """Field value: outer quotes off, doubled quotes undone, missing markers as NULL."""
    quoted = raw.startswith('"')
    inner = F.replace(F.substr(raw, F.lit(2), F.greatest(F.length(raw) - 2, F.lit(0))), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(raw)
    return F.when(value.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(value)


def parse_lines(classified: DataFrame) -> DataFrame:
    """Typed passenger rows of readable lines."""
    return classified.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantine_lines(classified: DataFrame) -> DataFrame:
    """Unreadable data lines, original text and reason."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
