"""Corpus operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm import (
    byte_pairs, exact_dedup, language, main_text, mixing, near_duplicates, private_data, shingles, token_counts,
    vector_search)
from salesmart.llm.byte_level import Vocabulary
from salesmart.llm.workspace import Workspace, temporary_tables

TEXTS = "doc_id long, text string, source string"


def documents(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, source) for i, t in enumerate(texts)], TEXTS)


@pytest.mark.parametrize("digest", [exact_dedup.sha256_of, lambda text: F.length(text).cast("string")])
def test_one_row_of_each_text_stays_even_if_digests_collide(spark, digest):
    rows = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "ab"), (4, None), (5, ""), (6, "x")], "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(rows, digest).collect()}
    assert got == {1: (3, 2, False), 2: (2, 1, True), 3: (3, 2, True), 4: (5, 2, False), 5: (5, 2, True), 6: (6, 1, True)}


def test_repeated_rows_leave_one(spark):
    rows = spark.createDataFrame([(1, "a", 7), (1, "a", 7), (None, None, 8)], "doc_id long, text string, digest int")
    assert sorted(r.digest for r in exact_dedup.without_duplicates(rows).collect()) == [7, 8]
    assert exact_dedup.duplicate_groups(rows.limit(0)).isEmpty()


def test_mix_takes_what_each_source_is_due(spark):
    rows = [(i, "w " * (i % 90), ["a", "b", "c", None][i % 4]) for i in range(400)] + [(400, None, "d")]
    docs = spark.createDataFrame(rows, TEXTS)
    settings = mixing.MixSettings(block_words=16, shard_slots=32)
    mix = mixing.mix_sources(docs, settings)
    taken = mixing.words_taken(mix).collect()
    for source in ("a", "b", "c", None, "d"):
        own = [r for r in taken if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
        assert all(r.taken <= 3 * r.size for r in own)
    assert sum({r.source: r.target for r in taken}.values()) == pytest.approx(sum(r.size for r in taken))
    words = mixing.mixed_documents(docs, mix).agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == sum(r.taken for r in taken)
    assert sorted(mixing.words_taken(mixing.mix_sources(docs, settings)).collect(), key=str) == sorted(taken, key=str)
    assert mixing.words_taken(mixing.mix_sources(docs.limit(0))).isEmpty()


def test_strict_spans_follow_their_patterns(spark):
    # Addresses and numbers below are invented for the test.
    texts = ["é a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111 4111-1111-1111-1111-9",
             "+1 (555) 123-4567 +49 (((  +12", "x" * 5000 + "@a 00127.0.0.1", "1" * 5000, None, ""]
    found = private_data.find_private_data(documents(spark, texts))
    got = {r.doc_id: r.s for r in found.select("doc_id", private_data.span_text("base").alias("s")).collect()}
    assert got == {0: "email:2:7,email:7:13,ip:14:21,ip:22:29", 1: "", 2: "phone:0:17", 3: "ip:5003:5014", 4: "", 5: "", 6: ""} | {
        0: ",".join(f"email:{m.start()}:{m.end()}" for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[0]))
           + ",ip:14:21,ip:22:29"}


def test_token_counts_equal_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, vocabulary = Tokenizer.from_file(path), Vocabulary.from_file(path)
    texts = ["Hello, world's  end\n\n", "é" * 50, "a<|endoftext|> b " * 60, " " * 300 + "x", "", None, "word " * 400]
    got = token_counts.with_token_counts(documents(spark, texts), vocabulary).collect()
    want = [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    assert [r.n_tokens for r in sorted(got, key=lambda r: r.doc_id)] == want
    assert [token_counts.count_tokens(vocabulary, t or "", 40, 5) for t in texts] == want


def test_encoding_and_back(spark):
    vocabulary = Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = ["Der Fluß, 123 les été", "", None, "\0 \t\n x", "same", "same", "<|endoftext|>", "long " * 300_000, "a" + " " * 60_000 + "b"]
    encoded = byte_pairs.decode_documents(byte_pairs.encode_documents(documents(spark, texts), vocabulary), vocabulary)
    for r in encoded.collect():
        text = texts[r.doc_id] or ""
        assert bytes(r.decoded).decode() == text
        assert np.frombuffer(r.ids, "<u4").tolist() == vocabulary.encoding.encode_ordinary(text)
        assert r.n_tokens == len(r.ids) // 4
    assert encoded.count() == len(texts)
    assert byte_pairs.encode_documents(documents(spark, texts).limit(0), vocabulary).isEmpty()


def test_many_blocks_share_words(spark):
    vocabulary = Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    draw = random.Random(5)
    texts = [" ".join(draw.choice(["one", "two", "drei", "4", "été", "\n"]) for _ in range(draw.randint(0, 40))) for _ in range(200)]
    encoded = byte_pairs.encode_documents(documents(spark, texts).repartition(13), vocabulary).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded} == {
        i: vocabulary.encoding.encode_ordinary(t) for i, t in enumerate(texts)}


def test_a_block_of_texts_is_put_together_in_small_batches():
    texts = pa.table({"doc_id": range(1000), "places": [byte_pairs._pack(np.zeros(2, "<u4").tobytes())] * 1000})
    answers = pa.table({"bucket": [0], "ids": [byte_pairs._pack(np.array([1, 7], "<u4").tobytes())], "n_words": [1]})
    encoded = byte_pairs._reassembled(texts, answers)
    assert encoded["ids"].to_pylist() == [np.array([7, 7], "<u4").tobytes()] * 1000
    assert max(b.num_rows for b in encoded.to_batches()) <= byte_pairs.TEXTS_SENT


def test_white_space_of_any_length_is_encoded():
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    vocabulary = Vocabulary.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ["a" + " " * 2_000_000 + "b", "\n" * 70_000, "é" + "\r\n" * 40_000 + "<|endoftext|>" + "\t" * 50_001 + "'s"]:
        want = library.encode(text, add_special_tokens=False).ids
        assert vocabulary.encode(text, special=True) == want
        assert token_counts.count_tokens(vocabulary, text) == len(want)


def test_languages_are_told_apart_on_held_out_texts(spark, root_dir):
    docs = spark.read.parquet(f"{root_dir}/sf0.001/documents.parquet").select(
        "text", "lang", language.held_out(F.col("doc_id")).alias("held_out"))
    profiles = language.learn_profiles(docs.filter("not held_out"))
    right = language.identify(docs.filter("held_out"), profiles).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95
    assert profiles.closest(None) == profiles.closest("12 !") == ("und", 0.0)
    assert language.learn_profiles(docs.limit(0)).closest("text") == ("und", 0.0)


class Measured:
    """Gives as a text's score the bytes that Python has taken since the first one."""

    def closest(self, text):
        if not tracemalloc.is_tracing():
            tracemalloc.start()
        held = tracemalloc.get_traced_memory()[0]
        if text.startswith("3999"):
            tracemalloc.stop()
        return "en", float(held)


def test_few_texts_at_a_time_are_python_strings(spark):
    docs = spark.range(0, 4000, 1, 1).selectExpr("repeat(id, 2000) as text")   # each batch of 1000 takes 8 MB itself
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        assert language.identify(docs, Measured()).agg(F.max("score")).first()[0] < 12e6
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_tables_are_saved_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(0, 4000, 1, 1).selectExpr("repeat('made up ', 1000) as text")   # 32 MB in one task
    with temporary_tables():
        saved = Workspace(spark, "batches").save(texts.mapInArrow(sizes, "size long"), "sizes")
        total, largest = saved.agg(F.sum("size"), F.max("size")).first()
    assert total >= 32e6 and largest < 6e6
    assert spark.conf.get(setting) == before


def test_highest_inner_products_with_ties(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.integers(-3, 4, 4) / 2]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in vector_search.top_scores(table, table.filter("vec_id % 100 = 0"), 10).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows[:300]}
    assert got == {q: sorted(((i, int(whole[q] @ v)) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:10]
                   for q in (0, 100, 200)}


def test_article_without_page_furniture():
    page = ("<html><head><title>x</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav>"
            "<div class='ad'>Buy, now!</div><article><h1>News &amp; views</h1><p>One  <b>two</b>,\nthree.<br><p>Four.</article>"
            "<div id='comments'><p>Nice, really nice.</p></div><footer>&copy;</footer></body></html>")
    assert main_text.main_text(page) == "News & views\nOne two, three.\nFour."
    assert main_text.main_text(None) == main_text.main_text("<nav>a</nav>") == ""


@pytest.mark.parametrize("start", [
    "<html><head><title>x</title><body>", "<head><title>x</title><noscript><img src=a></noscript>", "<title>x</title>",
    "<head><meta charset=utf-8><noscript><body>"])
def test_article_after_a_head_without_end_tag(start):
    assert main_text.main_text(start + "<article><p>One, two.</article>") == "One, two."
    assert main_text.main_text(start + "One, <b>two</b>.") == "One, two."


@pytest.mark.parametrize("around", ["<div>{}</div>", "{}", "<table><tr><td>{}</table>"])
def test_short_parts_of_a_text_without_article_stay(around):
    long = "Eight, marks, are, in, this, long, paragraph, " + "word " * 70 + "end."
    parts = ["A heading of forty characters, or nearly", long, "1", "two", "A source", long, "It ends."]
    content = ("<div>{}</div><div><p>{}</p></div><table><tr><td>{}<td>{}</table><div><a href=s>{}</a></div>"
               "<div><p>{}</p></div><div>{}</div>").format(*parts)
    menu = "<div><a href=a>Home</a> | <a href=b>News</a></div>"
    assert main_text.main_text(f"<body>{menu}{around.format(content)}{menu}").split("\n") == parts


def test_links_that_end_a_text_stay():
    text = "One, two, three. " * 9
    page = f"<body><div><a href=a>Home</a></div><div><p>{text}</p><div><ul><li><a href=b>A source</a></ul></div></div>"
    assert main_text.main_text(page) == text.strip() + "\nA source"


@pytest.mark.parametrize("around", [
    "<div class='content has-sidebar'>{}</div>", "<div id=page class=right-sidebar>{}</div>", "<form><div>{}</div></form>",
    "<article class='post comments-open'>{}</article>", "<main id=menu>{}</main>", "<div class=widget>{}</div>",
    "<form class=share><div class=widget>{}</div></form>"])
def test_names_of_furniture_do_not_take_the_text(around):
    text = "This text, as it is, has many words. " * 5
    page = "<body><div class='ad big'>Buy, now!</div>" + around.format(f"<p>{text}</p>") + "<div id=comments>Nice, really.</div>"
    assert main_text.main_text(page) == text.strip()


def test_text_spread_over_elements_named_like_furniture_stays_whole():
    page = "<form><h1>A title</h1><div class=widget>One, two, three, four.</div><div class=widget>Five.</div></form>"
    assert main_text.main_text(page) == "A title\nOne, two, three, four.\nFive."


@pytest.mark.parametrize("other", [
    "<div class='ad-slot'>Buy, now!</div>", "<section id=comments-section><p>Nice, really.</section>",
    "<div class=cookie-bar>We use cookies, as all do.</div>", "<div hidden>Not, seen.</div>",
    "<p style='display: none'>Not, seen.</p>", "<div class=x7><a href=a>More</a><p><a href=b>Even more</a></div>"])
def test_other_parts_are_left_out_inside_an_article_and_beside_a_text(other):
    text = "This text, as it is, has many words. " * 5
    for page in (f"<article><p>{text}</p>{other}<p>It ends.</p></article>", f"<article><p>{text}<p>It ends.</article>{other}"):
        assert main_text.main_text(page) == text.strip() + "\nIt ends."
    if "x7" not in other:
        assert main_text.main_text(f"<body><div><p>{text}</p></div>{other}") == text.strip()


def test_unclosed_comments_hidden_words_and_short_articles():
    text = "This text, as it is, has many words. " * 5
    assert main_text.main_text(f"<article><p>{text}</p><!-- <b>old</b> text") == text.strip()
    assert main_text.main_text("<article><p>One <span hidden>and <span>a</span> half</span>, two.</article>") == "One , two."
    assert main_text.main_text(f"<article><p>{text}</article><article>Short</article>") == text.strip() + "\nShort"


@pytest.mark.parametrize("element", ["<div><p>", "<div class=ad>", "<section><b>"])
def test_deeply_nested_pages_take_time_in_proportion(element):
    start = time.process_time()
    assert main_text.main_text(f"{element}word, " * 20_000).count("word") == 20_000
    assert time.process_time() - start < 5


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_duplicate_groups_equal_all_pairs(spark, words, percent):
    draw, texts = random.Random(1), [None, "", "a", "A"]
    for _ in range(25):
        base = [f"w{draw.randrange(300)}" for _ in range(draw.choice([3, 8, 12, 20, 40, 150]))]
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"w{draw.randrange(300)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set())
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= percent * len(x | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicate_groups(documents(spark, texts), near_duplicates.Similarity(words, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


@pytest.mark.parametrize("mode, pairs", [("across", 15), ("tree", 5)])
def test_sets_that_share_many_lists_are_paired_once(mode, pairs):
    lists = np.arange(20)
    members = [{"node": n, "n_shingles": 9, "component": n, "sketch": bytes(256), "lists": lists} for n in range(6)]
    filed = [near_duplicates._Filed(number, members, near_duplicates.Similarity()) for number in lists]
    assert len([pair for f in filed for pair in f.first_met(getattr(f, mode)())]) == pairs


def test_shingles_of_many_texts_take_little_memory():
    texts = pa.array(["some words of a text " * 50] * 10_000)
    tracemalloc.start()
    for _ in shingles.shingle_sets(texts, 5):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120 << 20


def test_wanted_texts_are_found_even_if_all_share_a_slot(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SLOTS", 1)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join([*words, "more"]), "some other text of a few words", None]
    groups = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in groups} == {0: 0, 1: 0, 2: 2, 3: 3}


def test_near_duplicates_are_linked_whatever_their_doc_ids(spark):
    words = [[f"{group}{i}" for i in range(60)] for group in "abc"]
    texts = [" ".join(w) for w in words] + [" ".join([*w[:-1], "end"]) for w in words]
    for ids, groups in [([1, 1, 1, 2, 3, 4], {1}), ([None, None, None, 2, 3, 4], {2, 3, 4})]:
        rows = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
        assert {r.component_id for r in near_duplicates.near_duplicate_groups(rows).collect()} == groups


def test_one_of_each_group_stays_without_doc_ids(spark):
    words = [f"w{i}" for i in range(60)]
    near, other = [" ".join([*words[:-1], end]) for end in "abc"], [" ".join([*words[::-1], end]) for end in "ab"]
    rows = [(None, near[0]), (None, near[1]), (None, near[1]), (7, other[0]), (8, other[1]), (None, other[1]),
            (None, "alone"), (None, None), (None, " "), (None, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in near_duplicates.one_of_each_group(docs).collect()]
    assert len([t for _, t in kept if t in near]) == 1
    assert sorted(map(str, (k for k in kept if k[1] not in near))) == sorted(
        map(str, [(7, other[0]), (None, "alone"), (None, None), (None, " "), (None, " ")]))


def test_documents_without_language_labels_stay(spark):
    docs = spark.createDataFrame([(1, "One text.", None), (2, "été", None), (3, "1, 2.", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def test_long_lists_are_split_without_losing_pairs(spark):
    filed = spark.range(40).selectExpr("id as node", "if(id < 30, 1L, id div 2) as key")
    lists = near_duplicates._lists(filed, cell=4)
    met = {(a, b) for r in lists.collect() for a in r.nodes for b in r.nodes if a < b}
    assert met == {(a, b) for b in range(40) for a in range(b) if b < 30 or a >= 30 and a // 2 == b // 2}
    assert "Window" not in lists._jdf.queryExecution().toString()


def test_stages_keep_columns_whatever_their_names(spark, tmp_path):
    names = ("size taken pass mixed_id words stretches doc kept_id keep_id group_size digest _found found lang_pred score "
             "kept_hash text_hash part node component_id source_key n").split()
    texts = [" ".join(f"w{(i * 31 + j * 7) % 90}x{j}" for j in range(20 + i)) for i in range(6)]
    rows = [(i, t, "a", "en") for i, t in enumerate([*texts, texts[0]])] + [(None, "alone here", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").select(
        "*", *[F.lit(name).alias(name) for name in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        with temporary_tables():
            kept = stage(spark, docs, "").drop("n_chars").collect()
        assert {r.doc_id for r in kept} >= {1, 2, 3, 4, 5}
        assert all(r[name] == name for r in kept for name in names)
    assert corpus_pipeline.encoded(spark, docs, "").count() == len(rows)


def test_run_folders_are_removed_once_the_result_is_written(spark, tmp_path):
    with temporary_tables():
        groups = exact_dedup.duplicate_groups(documents(spark, ["a", "b", "a"]))
        folder = os.path.dirname(os.path.dirname(groups.inputFiles()[0].removeprefix("file:")))
        groups.write.parquet(f"{tmp_path}/groups")
        assert os.path.exists(folder)
    assert not os.path.exists(folder)
    assert spark.read.parquet(f"{tmp_path}/groups").count() == 3
