"""Find credentials in texts: known forms, and strings that look random.

Known forms are patterns. Beyond them, every long run of code characters is put
through three tests of randomness for the encoding its characters suggest:
chi-squared for an even use of the alphabet, the number of runs above and below
its middle, and the correlation of neighbours. Ordinary identifiers, paths and
words fail them; keys and tokens do not.

Short names can pass such tests by chance, so a string must also be unlike
ordinary names: these are made of words, which change seldom between capitals,
small letters and digits and use the common letters most. That gives each string
a chance to be ordinary, which counts its length. From all strings of the corpus
a threshold is set for each encoding and length, so that at most a stated share
of the strings reported is expected to be ordinary (Benjamini and Hochberg).
Everything is DataFrame expressions.
"""

import math
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.llm.columns import let

# Kinds in the order in which spans with one start are listed, with their patterns.
ASSIGNMENT = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
LEAST_VALUE = 8
KINDS = [*PATTERNS, "random"]

# Strings put to the tests, and the alphabets they may be written in, smallest first.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
PART = r"[^\x20]{20,}"
# Signs of base64 and of base64url; no alphabet holds a string with both.
SIGNS = ["+/", "_-"]
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
# Chance that a random string fails the tests of randomness.
DISMISSED = 0.001
# Share of reported strings that may be ordinary, and the greatest chance to be
# ordinary with which any string is reported, however few others there are.
FALSE_REPORTS, MOST_CHANCE = 0.05, 0.001
# Letters that make up most of texts in Western European languages, and their share in ordinary names.
COMMON_LETTERS, COMMON_SHARE = "adeilnorst", 0.7
# Neighbours of different kinds (capital, small letter, digit) in ordinary names, with letters of one case and of both.
ONE_CASE_CHANGES, BOTH_CASES_CHANGES = 0.15, 0.4
# Steps in which p-values are counted, for each power of ten, and the last power.
STEPS, LAST_POWER = 20, 15

SPANS = "array<struct<start:int,kind:int,end:int>>"


def _span(start: Column, kind: int, end: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))


def find_all(text: Column, pattern: str, kind: int, accept=None, within=None) -> Column:
    """Spans of all matches from left to right, in characters from 0.

    Splitting at the matches gives the text between them, so lengths add up to
    positions. ``accept`` maps a match to whether it counts; ``within`` maps it
    to the spans inside it that count in its place.
    """
    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["match"])
        spans = (let(start, lambda at: F.transform(within(pair["match"]), lambda s: _span(at + s["start"], kind, at + s["end"])))
                 if within else F.array(_span(start, kind, end)))
        grown = F.concat(state["spans"], spans)
        return F.struct(end.alias("at"), (F.when(accept(pair["match"]), grown).otherwise(state["spans"])
                                          if accept else grown).alias("spans"))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = let(matches, lambda m: F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(m)).alias("between"), m.alias("match")))
    pairs = pairs.cast("array<struct<between:string,match:string>>")
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(pairs, start, step, lambda s: s["spans"])
                  ).otherwise(F.array().cast(SPANS))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms."""
    long_enough = lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= LEAST_VALUE
    return F.concat(*[find_all(text, pattern, KINDS.index(kind), long_enough if kind == "assign" else None)
                      for kind, pattern in PATTERNS.items()])


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, within 8e-8
    (Abramowitz and Stegun, formula 26.2.17 with its constants)."""
    def tail(x: Column) -> Column:
        t = 1 / (1 + 0.2316419 * F.abs(x))
        series = F.lit(0.0)
        for c in (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530):
            series = (series + c) * t
        return let(F.exp(-x * x / 2) / math.sqrt(2 * math.pi) * series, lambda p: F.when(x >= 0, p).otherwise(1 - p))
    return let(z, tail)


def encoding_of(token: Column) -> Column:
    """The smallest alphabet that holds the string; null for strings of letters
    in one case or of digits alone, which are words and numbers."""
    chosen = F.when(F.regexp_like(token, F.lit(r"^([a-z_/+-]+|[A-Z_/+-]+|[0-9_/+-]+)$")), None)
    for name, alphabet in ALPHABETS.items():
        chosen = chosen.when(F.length(F.translate(token, alphabet, "")) == 0, name)
    return chosen


def randomness(token: Column, encoding: Column) -> Column:
    """p-value of a string under the hypothesis that it is random: three times
    the smallest of the three tests' p-values."""
    alphabet = F.lit(None).cast("string")
    for name, letters in ALPHABETS.items():
        alphabet = F.when(encoding == name, letters).otherwise(alphabet)

    def tested(x: Column) -> Column:
        size, n, codes = F.length(x["alphabet"]), F.size(x["codes"]), x["codes"]
        middle = (size - 1) / 2
        squares = F.aggregate(F.split(x["alphabet"], ""), F.lit(0).cast("bigint"), lambda total, letter: total + let(
            (F.length(token) - F.length(F.replace(token, letter, F.lit("")))).cast("bigint"), lambda k: k * k))
        chi = squares * size / n - n
        # The cube root of chi-squared over its freedom is close to normal.
        spread = 2 / (9 * (size - 1))
        even = _upper_tail((F.pow(F.greatest(chi, F.lit(0.0)) / (size - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))

        def follow(state: Column, code: Column) -> Column:
            here = code - middle
            return F.struct(here.alias("last"), (state["changes"] + F.when(state["last"] * here < 0, 1).otherwise(0)).alias("changes"),
                            (state["products"] + state["last"] * here).alias("products"))

        def neighbours(found: Column) -> Column:
            runs = 2 * _upper_tail(F.abs(found["changes"] - (n - 1) / 2) / F.sqrt((n - 1) / 4))
            serial = 2 * _upper_tail(F.abs(found["products"]) / ((size * size - 1) / 12 * F.sqrt(n - 1)))
            return F.least(F.lit(1.0), 3 * F.least(even, runs, serial))

        start = F.struct(F.lit(0.0).alias("last"), F.lit(0).alias("changes"), F.lit(0.0).alias("products"))
        return let(F.aggregate(codes, start, follow), neighbours)

    # Long strings, such as embedded images, are taken apart piece by piece.
    codes = F.flatten(F.transform(F.regexp_extract_all(token, F.lit(".{1,4096}"), F.lit(0)), lambda piece: F.filter(
        F.transform(F.split(piece, ""), lambda c: F.instr(alphabet, c) - 1), lambda c: c >= 0)))
    return let(F.struct(alphabet.alias("alphabet"), codes.alias("codes")), tested)


def chance_ordinary(token: Column, encoding: Column) -> Column:
    """p-value of a string under the hypothesis that it is made of words: from
    its changes between kinds of characters and, unless it is hexadecimal, from
    how few of its letters are common ones. Signs do not count."""
    def excess(found: Column, n: Column, share: Column) -> Column:
        return (found - n * share) / F.sqrt(F.greatest(n, F.lit(1)) * share * (1 - share))

    kinds = F.translate(token, ascii_letters + digits + "+/_-", "a" * 26 + "A" * 26 + "0" * 10)
    changes = let(kinds, lambda k: excess(F.length(F.regexp_replace(k, r"(.)\1+", "$1")) - 1, F.length(k) - 1,
                                          F.when(encoding.startswith("base64"), BOTH_CASES_CHANGES).otherwise(ONE_CASE_CHANGES)))
    rare = let(F.lower(F.translate(token, digits + "+/_-", "")), lambda letters: excess(
        F.length(F.translate(letters, COMMON_LETTERS, "")), F.length(letters), F.lit(1 - COMMON_SHARE)))
    return _upper_tail(F.when(F.lower(encoding) == "hex", changes).otherwise((changes + rare) / math.sqrt(2)))


def _class_and_step(token: Column) -> Column:
    """Encoding with length class (doublings), and the step of the string's
    chance to be ordinary: 0 if it fails the tests of randomness."""
    def described(encoding: Column) -> Column:
        # Most strings are clearly made of words and need no further test.
        step = let(F.greatest(chance_ordinary(token, encoding), F.lit(10.0 ** -LAST_POWER)), lambda chance: F.when(
            (chance <= MOST_CHANCE) & (randomness(token, encoding) > DISMISSED), F.floor(-F.log10(chance) * STEPS)).otherwise(0))
        return F.when(encoding.isNotNull(), F.struct(
            F.concat(encoding, F.lit("/"), F.floor(F.log2(F.length(token))).cast("string")).alias("class"),
            step.cast("int").alias("step")))
    return let(encoding_of(token), described)


def strings_in(run: Column) -> Column:
    """The strings to test in a run of code characters, each with its ``start``.

    That is the run itself, unless it has signs of both base64 and base64url, as
    a key in a path or behind a prefix may: then it is cut at the signs of one
    and, apart from that, at those of the other, and all long parts are tested.
    Where the run holds a known form, what adjoins it is tested without it too,
    as the form would make a random neighbour look less even.
    """
    def placed(reading: Column) -> Column:
        starts = find_all(reading, PART, 0)["start"]
        return F.arrays_zip(starts.alias("start"), F.regexp_extract_all(reading, F.lit(PART), F.lit(0)).alias("token"))

    def mixed(reading: Column) -> Column:
        has = [F.length(F.translate(reading, signs, "")) < F.length(reading) for signs in SIGNS]
        return has[0] & has[1]

    def cut(readings: Column) -> Column:
        parts = F.flatten(F.transform(readings, lambda r: F.when(
            mixed(r), F.array(*[F.translate(r, signs, "  ") for signs in SIGNS])).otherwise(F.array(r))))
        return F.array_distinct(F.flatten(F.transform(parts, placed)))

    def tested(known: Column) -> Column:
        rest = F.aggregate(known, run, lambda left, k: F.overlay(left, F.repeat(F.lit(" "), k["end"] - k["start"]), k["start"] + 1))
        whole = F.array(F.struct(F.lit(0).alias("start"), run.alias("token")))
        return F.when(mixed(run) | (F.size(known) > 0), cut(F.array_distinct(F.array(run, rest)))).otherwise(whole)
    return let(known_secrets(run), tested)


def _joined(spans: Column) -> Column:
    """Spans in order, those that overlap made one."""
    def step(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), last["kind"].alias("kind"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] > span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
                      ).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), step)


def report_steps(docs: DataFrame, text_col: str = "text") -> dict[str, int]:
    """For each class of strings, the step from which they are reported; classes
    without one have nothing to report. Counts cover every string of every text,
    once however often it is repeated; at most one number for each class reaches
    the driver."""
    run = F.explode(F.regexp_extract_all(F.col(text_col), F.lit(CANDIDATE), F.lit(0)))
    counts = (docs.where(F.regexp_like(F.col(text_col), F.lit(CANDIDATE))).select(run.alias("run"))
              .select(F.explode(strings_in(F.col("run"))["token"]).alias("token"))
              .select(F.xxhash64("token").alias("key"), _class_and_step(F.col("token")).alias("x")).where("x is not null")
              .select("key", "x.class", "x.step").distinct().groupBy("class", "step").agg(F.count(F.lit(1)).alias("n")))
    below = Window.partitionBy("class").orderBy(F.desc("step"))
    found = (counts.withColumn("total", F.sum("n").over(Window.partitionBy("class"))).withColumn("smaller", F.sum("n").over(below))
             .where("step > 0").where(F.pow(F.lit(10.0), -F.col("step") / STEPS) <= FALSE_REPORTS * F.col("smaller") / F.col("total"))
             .groupBy("class").agg(F.min("step").alias("step")))
    return {r["class"]: r["step"] for r in found.collect()}


def random_strings(text: Column, reported: dict[str, int]) -> Column:
    """Spans of strings that look random and unlike ordinary names."""
    if not reported:
        return F.array().cast(SPANS)
    limits = F.create_map(*[F.lit(v) for item in sorted(reported.items()) for v in item])

    def looks_random(token: Column) -> Column:
        return let(_class_and_step(token), lambda x: F.coalesce(x["step"] >= F.try_element_at(limits, x["class"]), F.lit(False)))

    def random_parts(run: Column) -> Column:
        found = F.filter(strings_in(run), lambda s: looks_random(s["token"]))
        return _joined(F.transform(found, lambda s: _span(s["start"], kind, s["start"] + F.length(s["token"]))))

    kind = KINDS.index("random")
    return find_all(text, CANDIDATE, kind, within=random_parts)


def secret_spans(text: Column, reported: dict[str, int]) -> Column:
    """All spans in order of start, then kind. A random string within a known
    form is part of that form and is not listed again; one that reaches
    beyond it is."""
    def merged(known: Column) -> Column:
        fresh = F.filter(random_strings(text, reported), lambda r: ~F.exists(
            known, lambda k: (k["start"] <= r["start"]) & (r["end"] <= k["end"])))
        return F.array_sort(F.concat(known, fresh))
    return let(known_secrets(text), merged)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``secrets`` for every row: an array of ``start``, ``kind``
    (an index into ``KINDS``) and ``end``, in characters from 0, end exclusive.

    A null or empty text has no secrets. Repeated rows are scanned alike; an
    empty table gives no rows; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), secret_spans(text, report_steps(docs, text_col)).alias("secrets"))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``.
    Overlapping secrets share one mark; texts without any stay as they are."""
    text = F.col(text_col)

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = let(secret_spans(text, report_steps(docs, text_col)), lambda spans: F.when(F.size(spans) > 0, F.aggregate(
        spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))).otherwise(text))
    return docs.withColumn(text_col, F.when(text.isNotNull(), clean))
