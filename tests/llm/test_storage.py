"""Archives, shards, mixes and tokens: exact round trips and balances."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nimbus.llm import tokens
from nimbus.llm.bpe import encode_and_decode, load_bpe
from nimbus.llm.mixing import mix_sources, mixed_documents, source_targets
from nimbus.llm.ring_shards import shard_documents
from nimbus.llm.tables import RunTables
from nimbus.llm.token_files import read_token_index, write_token_files
from nimbus.llm.warc import read_archives, resolve_revisits, write_archives

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["The quick brown fox", None, "", " \t\n", "it's I'LL don't...!!! 123abc", "ΑΣΣ ΌΣ İstanbul ß ẞ", "é ́a é 가각",
         "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>", "👩‍👩‍👧 日本語 テスト १२३ ½", "a b c\x1cd\x85q", "a" * 3000, "th" * 400 + "e",
         "word " * 20_000, "same", "same"]


@pytest.fixture
def path(spark):
    return RunTables(spark, "test").path("stored")


def test_pages_survive_the_archive(spark, path):
    trap = "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n</p>"
    rows = [(5, "http://a/x y", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "http://b", "<p>é</p>"), (1, "http://c", None), (2, "http://d", ""),
            (4, "http://e", trap), (6, "http://f", "x" * 3_000_000), (None, "http://g", "<p>é</p>"), (3, None, "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    write_archives(pages, path)
    records = read_archives(spark, path)
    types = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in records.collect())
    assert types == sorted([(5, "revisit", 3), (3, "response", None), (9, "revisit", 3), (1, "response", None), (2, "revisit", 1),
                            (4, "response", None), (6, "response", None), (0, "response", None), (3, "response", None)], key=lambda x: x[:2])
    restored = {(r.page_id, r.payload, r.payload_bytes) for r in resolve_revisits(records).collect()}
    assert restored == {(i, h or "", len((h or "").encode())) for i, _, h in rows}


def test_small_payloads_are_stored_in_full(spark, path):
    write_archives(spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string"), path, least_bytes=3)
    assert {r.record_type for r in read_archives(spark, path).collect()} == {"response"}


@pytest.mark.parametrize("slack", [0.0, 0.25])
def test_shards_are_even_and_mostly_stay(spark, slack):
    docs = spark.range(3001).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("té").alias("text"), F.lit(0).alias("shard"))
    placed = shard_documents(docs, 7, slack=slack).collect()
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values()) and len(placed) == 3001
    sizes = [len(v) for v in slots.values()]
    assert max(sizes) - min(sizes) <= 1 if not slack else max(sizes) <= 3001 * 1.25 / 7 + 1
    grown = {r.doc_id: r.shard for r in shard_documents(docs, 8, slack=slack).collect()}
    assert sum(grown[r.doc_id] == r.shard for r in placed) > 3001 * (0.6 if slack else 0.5)
    assert {(r.size, r.home_shard == r.shard) for r in placed} <= {(4, True), (4, False)}
    assert shard_documents(docs.limit(0), 7).count() == 0


def test_one_repeated_id_fills_several_shards(spark):
    docs = spark.range(1000).select(F.lit(7).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    assert {r["count"] for r in shard_documents(docs, 4).groupBy("shard").count().collect()} == {250}


def test_targets_stop_at_their_limits(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 90), (None, 900), ("e", 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sources, 1.5, 2.0).collect()}
    # Weights 3, 1, 2, 3 and (last) 1: a, c and e stop at twice their size; b and the unnamed source share 2,800.
    assert got["a"] == 20 and got["c"] == 180 and got["e"] == 0
    assert abs(sum(got.values()) - 3000) < 1e-6 and got["b"] <= 2000 and got[None] <= 1800


def test_mix_meets_its_targets_and_repeats(spark):
    number = F.col("id")
    source = F.when(number % 3 == 0, "big").when(number % 40 != 1, F.concat(F.lit("s"), number % 2))
    text = F.when(number % 50 != 0, F.repeat(F.lit("word "), (number % 17).cast("int")))
    docs = spark.range(4000).select(number.alias("doc_id"), source.alias("source"), text.alias("text"), F.lit(1).alias("copies"))
    rows = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    taken, wanted = {}, {}
    for r in rows:
        taken[r.source], wanted[r.source] = taken.get(r.source, 0) + r.taken, r.target
        assert r.taken == r.copies * r.size <= 2 * r.size
    assert all(abs(taken[s] - wanted[s]) <= 8.5 for s in wanted)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in rows for _ in range(r.copies) if r.copies)
    again = mix_sources(docs.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in rows}
    assert mix_sources(docs.limit(0)).count() == 0


def test_good_documents_are_drawn_first(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"),
                                    F.when(F.col("id") % 2 == 0, "a b c d").otherwise("a*** b*** c*** d***").alias("text"))
    counts = {r.noisy: r["count"] for r in mix_sources(docs, share=0.3).where("taken > 0").groupBy((F.col("doc_id") % 2).alias("noisy")).count().collect()}
    assert counts[0] > 4 * counts[1]


def library_ids():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return tokenizer, [e.ids for e in tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_encoding_equals_the_library(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    tokenizer, expected = library_ids()
    rows = sorted(encode_and_decode(docs, VOCABULARY).collect())
    assert [r.token_ids for r in rows] == expected
    assert [r.decoded for r in rows] == [tokenizer.decode(ids, skip_special_tokens=False) for ids in expected]


def test_long_words_merge_alike_with_and_without_the_queue():
    bpe = load_bpe(VOCABULARY)
    for word in ["internationalization", "aaaaaaaaaaaaaaaaaaaaa", "thethethethethe", "zzzqqq"]:
        parts = [bpe.inner[b] for b in word.encode()[:-1]] + [bpe.last[word.encode()[-1]]]
        assert bpe._scan(list(parts)) == bpe._queue(list(parts))


def test_token_files_hold_all_ids_in_order(spark, path):
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(TEXTS)] + [(None, "none")], "doc_id long, text string").repartition(4)
    write_token_files(docs, path, VOCABULARY, end_id=2)
    expected = {100 - i: ids + [2] for i, ids in enumerate(library_ids()[1])}
    rows = sorted(read_token_index(spark, path).collect(), key=lambda r: r.start)
    assert rows[0].id is None and {r.id: r.ids for r in rows[1:]} == expected and [r.id for r in rows[1:]] == sorted(expected)
    at = 0
    for r in rows:
        assert r.start == at and r.n_tokens == len(r.ids)
        at += r.n_tokens
    columns = pq.ParquetFile(spark.read.parquet(path).inputFiles()[0].removeprefix("file:")).metadata.row_group(0)
    assert columns.column(0).has_column_index and columns.column(0).encodings == ("DELTA_BINARY_PACKED",)
    assert "RLE_DICTIONARY" in columns.column(3).encodings


def test_pieces_of_recent_texts_are_not_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    asked = []

    def encode(pieces):
        asked.extend(pieces)
        return [[len(piece), 70_000] for piece in pieces]

    texts = [pa.array([text]) for text in ("a bb", "ccc dddd", "eeeee", "dddd a")]
    ids = [found.to_pylist() for _, found in tokens.encode_texts(((text, text) for text in texts), encode, {})]
    assert asked == ["a", "bb", "ccc", "dddd", "eeeee", "a"]
    assert ids[-1] == [[4, 70_000, 1, 70_000]]
