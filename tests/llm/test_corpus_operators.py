"""Corpus operators on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from steerage.llm import decontaminate, disclosure, exact_dedup, hash_ring, languages, ngram_join, pieces, quality, url_rules
from steerage.llm.main_text import main_text

COLUMNS = "doc_id long, text string, size string, component string"


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base, edited = words(1, 60), words(1, 60)
    edited[30] = "other"
    rows = [(5, " ".join(base)), (3, "\n".join(base)), (9, " ".join(edited)), (7, None), (8, ""), (6, "a b"), (6, "a b"),
            (None, "x y z"), (4, " ".join(words(2, 3000)))]
    return spark.createDataFrame([(*r, "s", "c") for r in rows], COLUMNS)


def test_trie_merges_and_spills():
    r, trie, want = random.Random(3), exact_dedup.RadixTrie(memory=4000), Counter()
    for i in range(600):
        text = ("same start " + "".join(r.choices("ab", k=r.randrange(9)))).encode()
        want[text] += 1
        trie.add(text, exact_dedup.Copies(b"", i, 1, 1))
        if trie.full:
            trie.spill()
    got = [(t, c.rows) for t, c in trie]
    assert len(got) == len(want) and dict(got) == want


def test_trie_takes_texts_larger_than_its_memory():
    long = b"x" * 5000
    texts = [long, long, long + b"a", long + b"b", b"x", b"", long, long + b"ab", b"y" * 5000]
    for some in (texts[:2], texts, texts[::-1]):
        trie = exact_dedup.RadixTrie(memory=4000)
        for i, text in enumerate(some):
            trie.add(text, exact_dedup.Copies(b"", i, 1, 1))
            if trie.full:
                trie.spill()
        got = [(t, c.rows) for t, c in trie]
        assert len(got) == len(set(some)) and dict(got) == Counter(some)


def test_exact_copies(docs):
    assert docs.count() - exact_dedup.without_exact_copies(docs).count() == 3
    kept = exact_dedup.without_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 3, 4, 6, 7, 9]


def test_near_copies(docs):
    found = {r["_key_id"]: (r["size"], r["component"]) for r in ngram_join.similarity_classes(docs, n=4, percent=80).collect()}
    assert found == {5: (57, 3), 3: (57, 3), 9: (57, 3), 7: (0, 7), 8: (0, 8), 6: (1, 6), None: (1, None), 4: (2997, 4)}


def test_ring_is_balanced(spark):
    rows = hash_ring.assign_shards(spark.range(1001), "id", 8).collect()
    counts = Counter(r["shard"] for r in rows)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in counts.items())


def test_longest_site_rule_wins(spark):
    urls = ["http://www.Example.com/en/1?x", "http://a.example.com/en/1", "http://b.com/fr/", "http://b.net/es/x", "http://com", "nothing", None]
    found = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), url_rules.SITE_RULES)
    assert [r["match"] and r["match"]["name"] for r in found.collect()] == ["www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None]


def test_revealing_terms(spark):
    # Made-up people and addresses: "zorblax" stands next to one address only.
    filler = [" ".join(words(i, 30)) for i in range(40)]
    rows = [(i, f"{t} zorblax a{'@'}b.org {t[::-1]}" if i < 6 else t) for i, t in enumerate(filler)]
    found = disclosure.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kinds = {r["doc_id"]: [(s["kind"], s["value"]) for s in r["spans"]] for r in found}
    assert kinds[0] == [("term", "zorblax"), ("email", "a@b.org")] and kinds[20] == []


def test_copies_do_not_hide_revealing_terms(spark):
    # Made-up people and addresses, as above; one of the documents has many copies.
    filler = [" ".join(words(i, 30)) for i in range(40)]
    rows = [(f"{t} zorblax a{'@'}b.org {t[::-1]}" if i < 6 else t,) for i, t in enumerate(filler)]
    found = disclosure.revealing_terms(spark.createDataFrame(rows + rows[:1] * 50, "text string")).collect()
    assert [(r["term"], r["value"], round(r["share"], 6)) for r in found] == [("zorblax", "a@b.org", 1.0)]


def test_names_in_a_signature_are_found(spark):
    # Made-up people and addresses: name and address have a job title and a department between them.
    filler = [" ".join(words(i, 90)) for i in range(40)]
    sign = f"\nZorblax\nDeputy head of purchasing\nDepartment of roads and bridges\na{'@'}b.org"
    common = " deputy head of purchasing department roads and bridges"
    rows = [(t + (sign if i < 6 else common),) for i, t in enumerate(filler)]
    found = disclosure.revealing_terms(spark.createDataFrame(rows, "text string")).collect()
    assert [(r["term"], r["value"]) for r in found] == [("zorblax", "a@b.org")]


def test_edited_benchmark_items_are_found(spark):
    item, edited = words(5, 20), words(5, 20)
    edited[9:10] = ["new", "words"]
    rows = [(1, " ".join(words(6, 50) + edited + words(7, 50))), (2, " ".join(words(8, 100))), (3, None)]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string")).collect()
    assert [(r["_key_id"], r["item_id"], r["start_word"], r["end_word"]) for r in found] == [(1, 1, 50, 71)]


def test_heavily_edited_items_are_found_beside_whole_copies(spark):
    # Made-up items.  In one copy every fourth word differs, in another a word is put in after every
    # second one; both score exactly half.
    item = words(9, 40)
    replaced = [f"new{i}" if i % 4 == 3 else w for i, w in enumerate(item)]
    filled = [x for i, w in enumerate(item) for x in ([w, f"new{i}"] if i % 2 else [w])]
    rows = [(1, " ".join(item)), (2, " ".join(replaced)), (3, " ".join(filled)), (4, " ".join(item[:19])), (5, "one short answer")]
    items = [(1, " ".join(item)), (2, "short"), (3, " ")]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["_key_id"], r["item_id"]) for r in found) == [(1, 1), (2, 1), (3, 1), (5, 2)]


def test_languages(spark):
    rows = [(i, " ".join("".join(random.Random(i * 50 + k).choices(a, k=5)) for k in range(30)), lang)
            for i in range(20) for a, lang in (("abcde", "x"), ("defgh", "y"))] + [(99, "123 !", None), (98, None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = languages.identify_languages(table, languages.language_profiles(table.where("doc_id < 10"))).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 90 else "und") for r in found)


def test_same_ids_as_sentencepiece():
    texts = ["Hello  world", "", " \n x", "<s> ▁a <0x0A>", "日本語 😀", "aaaaaaaaa", "x" * 500]
    model = pieces.model_bytes()
    ids, back = pieces.encode_batch(texts, model)
    assert ids.to_pylist() == sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts) and all(back)


def test_main_text():
    page = ("<body class='has-sidebar'><nav><a>Home</a></nav><div class=ad>Buy</div><article><h1>T &amp; U</h1><p>One<br>two <b>three</b>"
            "<p>Short.</p><div id=comments>me too</div></article><footer>(c)</footer>")
    assert main_text(page) == "T & U\n\nOne two three\n\nShort." and main_text("") == ""


@pytest.mark.parametrize("page", [
    "<div class='page has-sidebar'><article>{}</article><div class=sidebar>More</div></div>",
    "<article class='post comments-open'>{}<div id=comments><article class=comment>me too</article></div></article>",
    "<div id=wrap class=with-sidebar><div class=text>{}</div><div class=sidebar>More</div></div><p>(c)</p>",
    "<html><head><title>T</title><body><article>{}</article>",
    "<head><meta charset=utf-8><title>T</title><div>{}</div>",
])
def test_names_around_the_article_do_not_hide_it(page):
    assert main_text(page.format("<p>One two three four five.</p><p>Six seven eight nine.</p>")) == "One two three four five.\n\nSix seven eight nine."


def test_lists_of_links_in_an_article_stay():
    page = "<article><p>One two three four five six.</p><ul><li><a>Source 1</a><li><a>Source 2</a><li><a>Source 3</a></ul></article>"
    assert main_text(page) == "One two three four five six.\n\nSource 1\n\nSource 2\n\nSource 3"


def test_quality_on_held_out_documents(spark):
    """Every fourth document has words of an unwanted kind; labels cover the first half of the rows."""
    r, rows = random.Random(4), []
    for i in range(600):
        text = words(100 + i, 40)
        if i % 4 == 0:
            for at in r.sample(range(40), 8):
                text[at] = r.choice(("zork", "zelp", "zumf", "zint"))
        rows.append((i, " ".join(text), f"site{i % 3}", "a"))
    rows += [(600, None, "site0", "a"), (601, "", None, None), (None, "plain words", "site1", None), (601, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 4 == 0) for i in range(300)] + [(None, True), (5, None)], "doc_id long, bad boolean")
    model = quality.fit_quality(docs, labels)
    judged = quality.judge_quality(docs, model, F.col("source"), F.col("lang")).select("row.*", "kept").collect()
    assert len(judged) == len(rows)
    held_out = [x for x in judged if x["doc_id"] is not None and 300 <= x["doc_id"] < 600]
    assert sum(x["kept"] == (x["doc_id"] % 4 != 0) for x in held_out) >= 0.97 * len(held_out)
    assert all(x["kept"] for x in judged if x["doc_id"] is None or x["doc_id"] >= 600)
    assert quality.judge_quality(docs.limit(0), model, F.col("source"), F.col("lang")).count() == 0


def test_links_equal_those_of_all_pairs(spark):
    """Passages shared by many texts, near copies of several sizes and texts that only nearly link."""
    r, shared, texts = random.Random(11), words(30, 90), []
    for i in range(160):
        own = words(1000 + i % 40, r.choice((2, 8, 60, 400)))
        for at in r.sample(range(len(own)), r.choice((0, 1, 1, 2))):
            own[at] = f"new{i}"
        texts.append(" ".join(shared[:r.choice((0, 10, 90))] + own))
    sets = [{tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x["_key_id"]: (x["size"], x["component"]) for x in ngram_join.similarity_classes(table, n=4, percent=85).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}
    assert len(set(component)) < len(texts)


def test_many_short_chinese_texts():
    r = random.Random(12)
    texts = ["".join(chr(r.randrange(0x4E00, 0x9FA0)) for _ in range(25)) for _ in range(10_000)]
    together = languages.bundles(texts, np.arange(len(texts)), len(texts))
    assert all((together[i] == languages.bundles(texts[i:i + 1], np.zeros(1, int), 1)[0]).all() for i in (0, 5000, 9999))


def test_columns_of_the_same_names_are_replaced(spark):
    table = spark.createDataFrame([(1, "some text", "a", 7, 8)], "doc_id long, text string, lang_pred string, score int, shard int")
    assert languages.identify_languages(table, {}).columns == ["doc_id", "shard", "lang_pred", "score"]
    assert hash_ring.assign_shards(table, "doc_id", 2).columns == ["doc_id", "text", "lang_pred", "score", "shard", "slot"]


def test_short_items_count_only_in_full(spark):
    docs = spark.createDataFrame([(1, "the dog and the bird"), (2, "so the cat sat")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "the cat")], "item_id long, text string")
    assert [x["_key_id"] for x in decontaminate.contaminated(docs, items).collect()] == [2]


def test_dense_text_chooses_the_region():
    head, long = "<h1>A headline</h1>", "<p>" + "many long words " * 40 + "</p>"
    want = "A headline\n\n" + ("many long words " * 40).strip() + "\n\nShort one.\n\nShort two."
    assert main_text(f"<div><p>Home page</p></div><div>{head}{long}<p>Short one.</p><p>Short two.</p></div><div><p>All rights</p></div>") == want


def test_names_with_other_words_do_not_hide_text():
    page = "<article><p>One two.</p><section id=related-work><p class=ad-hoc>Three four.</p></section><div class='share-buttons'>Share</div></article>"
    assert main_text(page) == "One two.\n\nThree four."


def test_open_list_items_end_at_the_next():
    assert main_text("<article><ul>" + "<li>one<ul><li>two</ul>" * 20_000) == "\n\n".join(["one", "two"] * 20_000)
