"""Byte-pair encoding with word ends, from a public vocabulary file.

A short word is two small arrays: its parts, and the rank of each pair of
neighbours. The pair of lowest rank is merged, its boundary removed and the
ranks on both sides looked up again, until no pair has a rank. Arrays this
short are faster to scan than any queue is to keep. Very long words, in which
that scan would be quadratic, use a queue with the same order of merges.
"""

import heapq
import json
import unicodedata
from functools import cache, lru_cache

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.tables import use_small_batches
from nimbus.llm.tokens import encode_texts, join_tokens

WORD_END = "</w>"
# Parts of the longest word whose ranks are scanned.
SHORT_WORD = 128
# A pair's rank is stored above the id it merges into.
_ID_BITS = 20
_NO_RANK = 1 << 60


def byte_letters() -> list[str]:
    """The visible character that stands for each byte: itself where Latin-1
    prints it, else the next unused character from 256 on."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printed else next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a ``tokenizers`` JSON file whose model is BPE
    with word ends, over lower-cased text without white space."""

    def __init__(self, description: dict):
        vocabulary = description["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in description["added_tokens"]}
        self.tokens = [""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, number in [*vocabulary.items(), *self.special.items()]:
            self.tokens[number] = token
        self.pairs = {(vocabulary[a], vocabulary[b]): rank << _ID_BITS | vocabulary[a + b]
                      for rank, (a, b) in enumerate(description["model"]["merges"])}
        self.inner = [vocabulary[c] for c in byte_letters()]
        self.last = [vocabulary[c + WORD_END] for c in byte_letters()]
        split = next(p for p in description["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.piece = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.between = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known: dict[bytes, bytes] = {}
        self.encode_piece = lru_cache(100_000)(self.merge)

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece of text without white space."""
        data = piece.encode()
        parts = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        return self._scan(parts) if len(parts) <= SHORT_WORD else self._queue(parts)

    def _scan(self, parts: list[int]) -> list[int]:
        find = self.pairs.get
        ranks = [find(pair, _NO_RANK) for pair in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == _NO_RANK:
                break
            i = ranks.index(lowest)
            parts[i] = lowest & (1 << _ID_BITS) - 1
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = find((parts[i - 1], parts[i]), _NO_RANK)
            if i < len(ranks):
                ranks[i] = find((parts[i], parts[i + 1]), _NO_RANK)
        return parts

    def _queue(self, parts: list[int]) -> list[int]:
        find, n = self.pairs.get, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(rank, i) for i in range(n - 1) if (rank := find((parts[i], parts[i + 1]), _NO_RANK)) != _NO_RANK]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if parts[i] < 0 or j >= n or find((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j], after[i] = rank & (1 << _ID_BITS) - 1, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (found := find((parts[left], parts[right]))) is not None:
                    heapq.heappush(queue, (found, left))
        return [p for p in parts if p >= 0]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word: special tokens as written, the rest normalised."""
        ids: list[int] = []
        for part in self.between.split(word) if "<" in word else (word,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part)
            # Letter by letter, as a capital sigma has one lower case here.
            part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()
            for piece in self.piece.findall(part):
                ids += self.encode_piece(piece)
        return ids

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return [self.encode_word(word) for word in words]


@cache
def load_bpe(path: str) -> WordBpe:
    """The encoder of a vocabulary file, loaded once in each Python process."""
    with open(path, encoding="utf-8") as file:
        return WordBpe(json.load(file))


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``token_ids`` and ``decoded`` for every row.

    ``vocabulary`` is the path of the vocabulary file on the driver, from where
    Spark sends it to the executors. ``decoded`` joins the tokens by spaces, as
    this vocabulary names no decoder. Whole texts are encoded, whatever their
    length. A null, empty or blank text has no ids and decodes to an empty text.
    Repeated rows are encoded alike; other columns are not read.
    """
    use_small_batches(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = vocabulary.rsplit("/", 1)[-1]

    def run(batches):
        bpe = load_bpe(SparkFiles.get(name))
        tokens = pa.array(bpe.tokens)
        for keys, ids in encode_texts(((b.column(0), b.column(1)) for b in batches), bpe.encode_words, bpe.known):
            yield pa.RecordBatch.from_arrays([keys, ids, join_tokens(ids, tokens)],
                                             ["id", "token_ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, token_ids array<int>, decoded string").withColumnRenamed("id", id_col))
