"""Streams split into many batches, arriving out of order, stopped and restarted."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pyarrow.parquet as pq

from steerage import schema as S
from steerage.plans import roster_sql as RS
from steerage.streaming.jobs import CsvIngest, latest_version_handler, passengers_table, run
from steerage.plans.csv_jobs import manifest_csv_parse
from tests.conftest import duck, frames_equal, sf_dir


def _split(table: str, parts: int, seed: int) -> list[str]:
    """Copies of a table's rows in ``parts`` shuffled files; returns their paths."""
    src = pq.read_table(os.path.join(sf_dir("sf0.01"), f"{table}.parquet"))
    idx = list(range(src.num_rows))
    random.Random(seed).shuffle(idx)
    out = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    paths = []
    for i in range(parts):
        chunk = src.take(idx[i::parts])
        p = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(chunk, p)
        paths.append(p)
    return paths


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(folder)


def test_latest_version_stream_survives_restart(spark, tmp_path):
    files = _split("labelled_passengers", 6, seed=5)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    for p in files[:3]:
        shutil.copy(p, landing)
    table = passengers_table(spark, str(tmp_path / "table"))
    ckpt = str(tmp_path / "ckpt")
    run(_stream(spark, landing, S.LABELLED), latest_version_handler(table), ckpt)
    for p in files[3:]:
        shutil.copy(p, landing)
    run(_stream(spark, landing, S.LABELLED), latest_version_handler(table), ckpt)
    want = duck(sf_dir("sf0.01")).execute(RS.PASSENGER_LATEST_VERSION_SQL).fetchdf()
    frames_equal(table.read().toPandas(), want)


def test_csv_stream_handles_late_headers(spark, tmp_path):
    files = _split("manifest_csv_lines", 5, seed=11)
    landing = str(tmp_path / "lines")
    os.makedirs(landing)
    for p in files:
        shutil.copy(p, landing)
    job = CsvIngest(spark, str(tmp_path / "state"))
    run(_stream(spark, landing, S.CSV_LINES), job.handle, str(tmp_path / "ckpt"))
    got = job.parsed.read().toPandas().sort_values("line_id").reset_index(drop=True)
    want = manifest_csv_parse(spark, sf_dir("sf0.01")).toPandas() \
        .sort_values("line_id").reset_index(drop=True)
    frames_equal(got[want.columns.tolist()], want)


def test_feed_reads_a_file_and_a_folder_of_files(spark, tmp_path):
    from steerage.streaming.jobs import feed

    rows = spark.range(20)
    rows.repartition(3).write.parquet(str(tmp_path / "folder.parquet"))
    rows.toPandas().to_parquet(str(tmp_path / "file.parquet"))
    for table in ("folder", "file"):
        q = feed(spark, str(tmp_path), table, rows.schema).writeStream.format("memory").queryName(table) \
            .trigger(availableNow=True).start()
        q.awaitTermination()
        assert spark.table(table).count() == 20
