"""The corpus operators on small rows with odd cases, against brute force or round trips.
All texts, numbers and addresses are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import subprocess
import sys
from base64 import b32encode
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import keep_one_of_similar
from loanbook.llm import bpe
from loanbook.llm.decontamination import remove_benchmark_passages
from loanbook.llm.html_text import Page, extract_main_text, fit_main_text
from loanbook.llm.language_id import identify_languages, train_languages
from loanbook.llm.line_dedup import drop_repeated_lines
from loanbook.llm.links import connected_components
from loanbook.llm.pseudonyms import _DAYS, Permutation, _luhn, pseudonymise, replace_personal_data
from loanbook.llm.similar_texts import group_similar_texts
from loanbook.llm.similar_vectors import link_similar_vectors
from loanbook.llm.toxicity import ExampleIndex, fit_toxicity, score_toxicity
from loanbook.llm.warc import VERSION, read_records, write_archives

DOCS = "doc_id long, text string, n_dropped string, score string"  # two columns named like added ones


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)


def _words(i, n=60):
    return [f"w{(i * 7919 + k * k) % 100003}" for k in range(n)]


def test_repeated_lines_stay_in_the_first_document(spark):
    rows = {r["doc_id"]: r for r in drop_repeated_lines(_docs(spark, [
        "A shared notice\nown", " a SHARED notice \nshort\nmine", None, "", "short\nshort"])).collect()}
    assert [rows[i]["text"] for i in range(5)] == ["A shared notice\nown", "short\nmine", None, "", "short\nshort"]
    assert [(rows[i]["n_lines"], rows[i]["n_dropped"]) for i in range(5)] == [(2, 0), (3, 1), (1, 0), (1, 0), (2, 0)]


def test_benchmark_passages_are_cut_in_any_number_of_blocks(spark):
    item = " ".join(_words(1, 14))
    docs = _docs(spark, [f"before {item.upper()}, after", "nothing here", None, "", "tiny item", " ".join(_words(1, 9))])
    benchmark = spark.createDataFrame([(1, item), (2, "Tiny item!"), (3, None), (None, "nothing here"), (4, "")], "item_id long, text string")
    for block in (20_000_000, 40):
        rows = {r["doc_id"]: r for r in remove_benchmark_passages(docs, benchmark, block_chars=block).collect()}
        assert [(rows[i]["n_words"], rows[i]["n_hit"], rows[i]["items"]) for i in range(6)] == [
            (16, 14, ["1"]), (2, 0, []), (0, 0, []), (0, 0, []), (2, 2, ["2"]), (9, 0, [])]
        assert rows[0]["text"] == "before , after" and rows[2]["text"] is None


@pytest.mark.parametrize(("shingle", "threshold"), [(3, 0.9), (5, 0.8)])
def test_similar_texts_equal_brute_force(spark, shingle, threshold):
    texts = [None, "", "one", "One", "two words"]
    for group in range(6):
        for copy in range(9):
            words = _words(group, 80)
            words[copy * 3:copy * 3 + copy % 3] = [f"new{copy}"] * (copy % 3)
            texts.append(" ".join(words[:80 - copy]))
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9:
                    smallest[i] = min(smallest[i], smallest[j])
    found = group_similar_texts(_docs(spark, texts), shingle=shingle, threshold=threshold, block_rows=5).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), smallest[i]) for i in sets}


def test_pipeline_stages_take_effect_one_after_the_other(spark, tmp_path):
    """The texts, insults and benchmark item are made up."""
    def text(i, extra=""):
        return " ".join(_words(i, 40)) + extra

    item = " ".join(_words(900, 12))
    texts = [text(i, " nastyword" if i % 5 == 0 else "") for i in range(60)]
    texts += [text(200, "\nA shared line of text"), text(201, "\nA shared line of text"), text(202) + " end", text(202) + " stop", f"{text(203)} {item} after", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), "0.7") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, after = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        after[name] = {r["doc_id"]: r.asDict() for r in kept.collect()}
        assert name == "tokens" or kept.columns == docs.columns
    assert set(after["toxicity"]) == {i for i in range(67) if i >= 60 or i % 5} and after["toxicity"][1]["score"] == "0.7"
    assert after["line_dedup"][60]["text"] == texts[60] and after["line_dedup"][61]["text"] == text(201)
    assert set(after["toxicity"]) - set(after["similar_texts"]) == {63}
    assert after["decontamination"][64]["text"].split() == [*_words(203, 40), "after"] and after["decontamination"][65]["text"] is None
    assert after["tokens"][66]["n_tokens"] == 0 and after["tokens"][60]["n_tokens"] > 40
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(after["tokens"])


def test_repeated_rows_are_one_document(spark):
    texts = [" ".join(_words(i)) for i in range(3)]
    rows = [(0, texts[0]), (0, texts[0]), (1, texts[1]), (2, texts[0]), (3, None), (3, None), (None, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in group_similar_texts(docs).collect()) == [(0, 56, 0), (1, 56, 1), (2, 56, 0), (3, 0, 3)]
    kept = keep_one_of_similar(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[4], rows[6]], key=str)


def test_similar_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(20, 16))
    vectors = [(c + draw.normal(size=16) * 0.06).tolist() for c in centres for _ in range(12)] + [[1.0] * 16] * 3
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0], None)]
    unit = np.array([v / np.linalg.norm(v) for v in map(np.array, vectors)])
    label = np.arange(len(vectors)) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(vectors), dtype=bool)
    found = {r["vec_id"]: r for r in link_similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), leaf_rows=16, block_rows=8).collect()}
    assert len(found) == len(rows)
    assert [found[i]["n_links"] for i in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (1000, 1001, 1002, 1003, 1004, 2000))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_archives_return_every_payload(spark, tmp_path):
    trap = f"{VERSION}a\r\n\r\n{VERSION}b\r\n\r\n"
    html = [None, "", "<p>é</p>", "<p>é</p>", trap, "x" * 25 + trap, "long " * 9]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://u/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/w", chunk_chars=10)
    rows = {r["page"]: r for r in read_records(spark, f"{tmp_path}/w").collect()}
    assert [rows[i]["payload_bytes"] for i in range(7)] == [len((h or "").encode()) for h in html]
    assert [rows[i]["refers_to"] for i in range(7)] == [None, 0, None, 2, None, None, None]
    assert len({rows[i]["digest"] for i in range(7)}) == 5


@pytest.mark.parametrize("chunk", [1, 3, 9, 1 << 20])
def test_archives_return_payloads_made_of_their_own_syntax(spark, tmp_path, chunk):
    rng = np.random.default_rng(chunk)
    parts = ["\r\n", "\r", "\n", "\r\n\r\n", "WARC", "/1.1", "WARC/1.1", VERSION, "Content-Length: 3\r\n", "é", "x"]
    html = ["".join(rng.choice(parts, rng.integers(0, 9))) for _ in range(300)]
    # around the 64 KiB that readers take at a time
    html += ["y" * (65_536 - k) + "\r\n" * (k % 4) + "WARC/1.1" * (k % 3) for k in range(0, 600, 25)] if chunk > 9 else []
    pages = spark.createDataFrame([(i, f"http://u/{i} WARC/1.1", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    write_archives(pages.repartition(2), f"{tmp_path}/w", chunk_chars=chunk)
    rows = {r["page"]: r for r in read_records(spark, f"{tmp_path}/w").collect()}
    digests = [b32encode(hashlib.sha1(h.encode()).digest()).decode() for h in html]
    first = {d: i for i, d in reversed(list(enumerate(digests)))}
    assert {i: (r["payload_bytes"], r["digest"], r["record_type"], r["refers_to"]) for i, r in rows.items()} == {
        i: (len(h.encode()), d, "response" if first[d] == i else "revisit", None if first[d] == i else first[d])
        for i, (h, d) in enumerate(zip(html, digests))}


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Hello  Wörld's 123", "ΟΔΟΣ İx <|endoftext|>y", "a" * 3000, "unbelievablethingness " * 3, "…—日本語 👍🏽"]
    library = Tokenizer.from_file(path)
    rows = {r["doc_id"]: r for r in bpe.encode_texts(_docs(spark, texts), path, decode=True).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i]["tokens"], "<u4").tolist() == ids
        assert rows[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_tokens_are_looked_up_only_in_lengths_that_exist():
    class Counted(dict):
        lookups = 0

        def get(self, *key):
            self.lookups += 1
            return super().get(*key)

    # a vocabulary made up for the test, with one long token that starts unlike the word
    tokens = {"a": 0, "b": 1, "b</w>": 2, "ab": 3, "ab" * 2: 4, "ab" * 4: 5, "ab" * 8: 6}
    encoder = bpe.WordEncoder({"tokens": tokens, "merges": [(0, 1, 3), (3, 3, 4), (4, 4, 5), (5, 5, 6)]})
    encoder.inner = Counted(encoder.inner)
    assert encoder.propose(b"b" * 40) == [1] * 39 + [2]
    assert encoder.inner.lookups <= 2 * 40
    assert encoder.propose(b"ab" * 13 + b"b") == [6, 5, 3, 2]


def test_pseudonyms_keep_format_and_links(spark):
    card = "4111 1111 1111 1111"
    text = f"card {card}, again {card}; 2024-02-29 10.0.0.255 999.1.1.1 ab.12@mail.example.com +1 (212) 555-0187 4111111111111112"
    rows = {r["doc_id"]: r for r in replace_personal_data(_docs(spark, [text, f"x {card}", None, ""]), "key").collect()}
    cards = re.findall(r"\d{4} \d{4} \d{4} \d{4}", rows[0]["text"] + rows[1]["text"])
    assert len(cards) == 3 and len(set(cards)) == 1 and cards[0] != card and _luhn(cards[0].replace(" ", "")) % 10 == 0
    assert [f["kind"] for f in rows[0]["found"]] == ["card", "card", "date", "ip", "email", "phone"]
    assert "999.1.1.1" in rows[0]["text"] and "4111111111111112" in rows[0]["text"] and rows[2]["text"] is None
    move = Permutation(b"k")
    assert sorted(move(i, 500, "t") for i in range(500)) == list(range(500)) and move(_DAYS - 1, _DAYS, "t") < _DAYS


def test_toxicity_and_language_on_held_out_texts(spark):
    plain = [" ".join(_words(i, 12)) for i in range(120)]
    texts = [p + (" nastyword" if i % 4 == 0 else "") for i, p in enumerate(plain)]
    docs = _docs(spark, texts)
    model = fit_toxicity(docs.where("doc_id < 80").withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int")))
    scored = score_toxicity(_docs(spark, [*texts[80:], None, ""]), model).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] < 40 and r["doc_id"] % 4 == 0) for r in scored)
    say = {"en": "the quick brown fox with that thing over there ", "de": "der schnelle braune fuchs und das ding über dort "}
    taught = spark.createDataFrame([(say[k] * n, k) for k in say for n in range(1, 9)] + [(None, "en"), ("x", None)], "text string, lang string")
    asked = _docs(spark, ["that brown thing", "das braune Ding", None, "12 !?", ""])
    assert {r["doc_id"]: r["lang_pred"] for r in identify_languages(asked, train_languages(taught)).collect()} == dict(
        enumerate(["en", "de", "und", "und", "und"]))


def test_pseudonyms_stay_linked_and_leak_nothing():
    """All numbers, dates and addresses are made up."""
    move = Permutation(b"key")

    def changed(text):
        return pseudonymise(text, move)[0]

    national, abroad = changed("(212) 555-0187"), changed("+1 (212) 555-0187")
    assert national != "(212) 555-0187" and re.sub(r"\D", "", abroad) == "1" + re.sub(r"\D", "", national)
    for unpadded, padded in (("5/3/2024", "05/03/2024"), ("15/3/2024", "15/03/2024"), ("5/11/2024", "05/11/2024")):
        new = changed(unpadded)
        assert new != unpadded and [len(n) for n in new.split("/")] == [len(n) for n in unpadded.split("/")]
        assert changed(padded) == "/".join(n.zfill(2) for n in new.split("/"))
    assert changed("000-12-3456 666-12-3456 900-12-3456 123-00-4567 123-45-0000") == "000-12-3456 666-12-3456 900-12-3456 123-00-4567 123-45-0000"
    socials = {changed(f"{area}-45-6789") for area in range(100, 400)}
    assert len(socials) == 300 and all(s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" for s in socials)
    name = "secretperson" * 5
    kept = [sum(a == b for a, b in zip(name, changed(f"{name[:-1]}{last}@mail.example"))) for last in "abcdefgh"]
    assert max(kept) < 15


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_nearest_examples_equal_brute_force(block):
    rng = np.random.default_rng(2)
    terms = np.sort(rng.integers(0, 2 ** 63, 40, dtype=np.uint64))

    def text():
        return np.sort(rng.choice(terms, rng.integers(1, 9), replace=False)), rng.integers(1, 5, 9).astype(float)

    vectors = [(t, n[:len(t)]) for t, n in (text() for _ in range(150))]
    vectors += vectors[:20]  # ties
    weights = rng.random(40) + 0.1
    index = ExampleIndex({"terms": terms, "weights": weights, "toxic": np.zeros(len(vectors)), "vectors": vectors}, block)
    dense = np.zeros((len(vectors), 40))
    for row, (own, times) in zip(dense, vectors):
        row[np.searchsorted(terms, own)] = (1 + np.log(times)) * weights[np.searchsorted(terms, own)]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    for i, (own, times) in enumerate(vectors):
        cosines = dense @ dense[i]
        cosines[i] = 0
        near, found = index.nearest(own, times, 7, but=i)
        expected = np.sort(cosines[cosines > 0])[::-1][:7]
        assert np.allclose(found, expected) and np.allclose(cosines[near], found) and i not in near


def test_toxicity_from_few_examples(spark):
    insults = ["nastyword", "meanword", "rudeword"]  # made up, each in three of 70 texts
    texts = [" ".join(_words(i, 12)) + (f" {insults[i % 3]}" if i < 9 else "") for i in range(70)]
    model = fit_toxicity(_docs(spark, texts).withColumn("toxic", (F.col("doc_id") < 9).cast("int")))
    asked = _docs(spark, [*(" ".join(_words(i + 500, 12)) + f" {word}" for i, word in enumerate([*insults, "kindword"])), None])
    assert [r["score"] >= 0.5 for r in score_toxicity(asked, model).orderBy("doc_id").collect()] == [True] * 3 + [False] * 2
    harmless = fit_toxicity(_docs(spark, texts).withColumn("toxic", F.lit(0)))
    assert len({r["score"] for r in score_toxicity(asked, harmless).collect()}) == 1


def test_a_small_language_beside_a_very_large_one(spark):
    draw = np.random.default_rng(5)
    large = ["".join(map(chr, draw.integers(0x4E00, 0x9000, 13_000))) for _ in range(40)] * 2  # random characters
    taught = spark.createDataFrame([(t, "zh") for t in large] + [("the quick brown fox", "en"), ("der schnelle Fuchs", "de")], "text string, lang string")
    asked = _docs(spark, ["quick fox", "schneller Fuchs", large[0][:50]])
    assert [r["lang_pred"] for r in identify_languages(asked, train_languages(taught)).orderBy("doc_id").collect()] == ["en", "de", "zh"]


def test_languages_in_any_number_of_blocks(spark):
    say = {"en": "the quick brown fox with that thing", "de": "der schnelle braune Fuchs und das Ding", "fr": "le renard brun et cette chose"}
    taught = spark.createDataFrame([(t, k) for k, t in say.items()], "text string, lang string")
    asked = _docs(spark, [*say.values(), "that brown thing", "das braune", "une chose", None, "12", "q", "жук"])
    found = []
    for cells, blocks in ((4_000_000, 1), (150, 2), (10, 11)):
        model = train_languages(taught, block_cells=cells)
        assert len(model["blocks"]) >= blocks
        found.append(identify_languages(asked, model).orderBy("doc_id").collect())
    assert [r["lang_pred"] for r in found[0]][:8] == ["en", "de", "fr", "en", "de", "fr", "und", "und"]
    for other in found[1:]:
        assert [(r["lang_pred"], r["rejected"]) for r in other] == [(r["lang_pred"], r["rejected"]) for r in found[0]]
        assert np.allclose([r["score"] for r in other], [r["score"] for r in found[0]], atol=1e-4)


def test_main_text_without_menus_and_comments(spark):
    body = "".join(f"<p>Sentence {i}, of the   <b>art</b>icle &amp; more.</p>" for i in range(6))
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a href=x>Menu</a></nav>"
            "<{0}><h1>Title</h1>" + body + "</{0}><div class='comments'><p>Nice one</p></div><footer>Foot</footer></body></html>")
    pages = spark.createDataFrame([(i, page.format("article").replace("Title", f"Title {i}")) for i in range(30)] + [(98, None), (99, "")], "page_id long, html string")
    rows = {r["page_id"]: r["text"] for r in extract_main_text(pages, fit_main_text(pages)).collect()}
    assert rows[3] == "Title 3 " + " ".join(f"Sentence {i}, of the article & more." for i in range(6))
    assert rows[98] == rows[99] == ""


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title><script>x</script><body><p>Seen", "<head><title>t</title><meta charset=utf-8><p>Seen",
    "<body><button>Menu<p>Seen</p>", "<div><button>Menu</div>Seen", "<select><option>One<article>Seen</article>",
    "<button><div>Menu</div>more</button>Seen", "<head><noscript><p>No</p></noscript><style>p</style></head>Seen"])
def test_hidden_elements_end_where_html_lets_them(page):
    assert "".join(part[1] for part in Page(page).parts if part) == "Seen"


def test_empty_tables(spark):
    none = _docs(spark, ["x"]).where("doc_id < 0")
    assert drop_repeated_lines(none).count() == group_similar_texts(none).count() == 0
    assert score_toxicity(none, fit_toxicity(none.withColumn("toxic", F.lit(1)))).count() == 0
    assert identify_languages(none, train_languages(none.withColumn("lang", F.lit("en")))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert link_similar_vectors(vectors).count() == 0


#: Runs where the workers cannot import the library: only this process knows its folder.
_ELSEWHERE = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession, functions as F
from loanbook.llm import *
from loanbook.llm import (decontamination, html_text, infilling, language_id, line_dedup, packing, pseudonyms, similar_texts,
                          similar_vectors, toxicity, turn_repair, warc)
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2") \\
    .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate()
spark.sparkContext.setCheckpointDir(sys.argv[2])
def imports(batches):
    try:
        import loanbook
        yield from batches
    except ModuleNotFoundError:
        pass
docs = spark.createDataFrame([(i, f"some words of text {i}, you fool", "en", i % 2) for i in range(8)], "doc_id long, text string, lang string, toxic int")
assert docs.mapInPandas(imports, docs.schema).count() == 0
pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.concat(F.lit("<article><p>"), "text").alias("html"))
vectors = docs.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0), F.col("doc_id").cast("double")).alias("embedding"), F.lit(1).alias("label"))
warc.write_archives(pages, sys.argv[2] + "/archives")
turns = docs.select(F.lit(1).alias("conv_id"), F.col("doc_id").alias("turn"), F.lit("user").alias("role"), "text")
for result in (
        html_text.extract_main_text(pages, html_text.fit_main_text(pages)), similar_vectors.link_similar_vectors(vectors),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs)), similar_texts.group_similar_texts(docs), warc.read_records(spark, sys.argv[2] + "/archives"),
        decontamination.remove_benchmark_passages(docs, docs.select(F.col("doc_id").alias("item_id"), "text")), line_dedup.drop_repeated_lines(docs),
        pseudonyms.replace_personal_data(docs, "key"), language_id.identify_languages(docs, language_id.train_languages(docs)),
        infilling.restore_texts(infilling.rearrange_texts(docs)), packing.pack_documents(docs, sys.argv[3])):
    assert result.count() == 8 and len(result.collect()) == 8
assert turn_repair.repair_report(turns).count() == 1
"""


def test_workers_need_no_package(tmp_path):
    (tmp_path / "run.py").write_text(_ELSEWHERE)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    settings = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "run.py", str(Path(__file__).parents[2]), str(tmp_path / "shared"), vocabulary],
                   cwd=tmp_path, env=settings, check=True, timeout=600)
