"""Token ids in Parquet files that can be read in part.

Documents are stored in order of their id, one row each: the id, the number of
tokens, the tokens before it in its file, and the ids as a list. Ids repeat, so
their pages are dictionary-encoded; the ascending columns are delta-encoded.
Row groups and pages have set sizes and page indexes, so a reader finds a range
of documents, or their lengths alone, without touching other token pages.
"""

import os
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.tables import use_small_batches
from nimbus.llm.tokens import encode_texts

ROW_GROUP_BYTES, PAGE_BYTES = 16 << 20, 256 << 10
COLUMNS = ("id", "n_tokens", "tokens_before")


@cache
def _library(path: str):
    """The encoder of pieces and those it has encoded, kept in each Python process."""
    # Spark runs one task on each core; the library must not start threads of its own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return piece_encoder(tokenizer), {}


def piece_encoder(tokenizer):
    """Encode pieces of text by the library's own steps.

    Whole encodings also carry offsets and masks, which cost more than the ids.
    Lower-case ASCII letters need no step but the model's. Words of other
    letters are encoded together and parted at the tokens that end a word.
    """
    model, normal, split = tokenizer.model, tokenizer.normalizer, tokenizer.pre_tokenizer
    suffix = model.end_of_word_suffix
    ends = {number for token, number in tokenizer.get_vocab().items() if token.endswith(suffix)} if suffix else set()

    def one(piece: str) -> list[int]:
        if "<" in piece:  # perhaps a special token
            return tokenizer.encode(piece, add_special_tokens=False).ids
        if piece.isascii() and piece.isalpha() and piece.islower():
            return [t.id for t in model.tokenize(piece)]
        return [t.id for part, _ in split.pre_tokenize_str(normal.normalize_str(piece)) for t in model.tokenize(part)]

    def together(words: list[str]) -> dict[str, list[int]]:
        ids = tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids if ends and words else []
        cuts = [0, *(at for at, number in enumerate(ids, 1) if number in ends)]
        # Each word ends at least once; with more ends, some word has several parts.
        return {word: ids[a:b] for word, a, b in zip(words, cuts, cuts[1:])} if len(cuts) == len(words) + 1 else {}

    def encode(pieces: list[str]) -> list[list[int]]:
        known = together([piece for piece in pieces if piece.isalpha() and not piece.isascii()])
        return [known[piece] if piece in known else one(piece) for piece in pieces]

    return encode


def _encode(name: str, end_id: int):
    def run(batches):
        encode, known = _library(SparkFiles.get(name))
        before = 0
        for keys, ids in encode_texts(((b.column(0), b.column(1)) for b in batches), encode, known, end_id):
            bounds = ids.offsets.to_numpy().astype(np.int64)
            yield pa.RecordBatch.from_arrays([keys, pa.array(np.diff(bounds)), pa.array(before + bounds[:-1]), ids],
                                             [*COLUMNS, "ids"])
            before += int(bounds[-1])
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, close it with ``end_id`` and store the ids at ``path``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file on the driver whose
    pieces never span white space. A null or empty text is stored as its end
    token alone. Rows without an id come first; rows that repeat an id stay
    next to each other.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    spark.sparkContext.addFile(tokenizer)
    encoded = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id")
               .mapInArrow(_encode(tokenizer.rsplit("/", 1)[-1], end_id), "id bigint, n_tokens bigint, tokens_before bigint, ids array<int>"))
    writer = (encoded.write.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
              .option("parquet.writer.version", "v2"))
    for column in COLUMNS:
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    writer.parquet(path)


def _checksums(batches):
    for batch in batches:
        ids = batch.column("ids")
        offsets, data = ids.offsets.to_pylist(), memoryview(ids.values.to_numpy().astype("<u4")).cast("B")
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())],
                                         [*batch.schema.names[:-1], "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids`` of every document. Ids are only read if they are selected."""
    stored = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("file"))
    files = stored.groupBy("file").agg(F.min("id").alias("first"), F.sum("n_tokens").alias("total"))
    # One row for each file, in the order of their documents; Spark lists as many files itself.
    in_order = files.orderBy(F.col("first").asc_nulls_first()).select("file", "total").collect()
    earlier = accumulate((f.total for f in in_order), initial=0)
    bases = spark.createDataFrame([(f.file, base) for f, base in zip(in_order, earlier)], "file string, base bigint")
    return stored.join(F.broadcast(bases), "file").select("id", (F.col("base") + F.col("tokens_before")).alias("start"), "n_tokens", "ids")


def token_checksums(index: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, over the ids as little-endian 32-bit numbers."""
    return index.select("id", "start", "n_tokens", "ids").mapInArrow(
        _checksums, "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
