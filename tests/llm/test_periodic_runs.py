"""Runs of repeated words against a search over all starts and periods."""

import numpy as np
import pytest

from nimbus.llm.periodic_runs import find_runs, periodic_runs, strongest


def all_runs(words):
    """Every maximal stretch with its smallest period, by trying all of them."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_runs_match_a_search_over_all_periods(letters):
    random = np.random.default_rng(letters)
    for _ in range(250):
        words = random.integers(0, letters, int(random.integers(0, 200)))
        for _ in range(int(random.integers(0, 3))):  # repeats of a random period, with a fault now and then
            period, times = int(random.integers(1, 70)), int(random.integers(2, 9))
            at = int(random.integers(0, len(words) + 1))
            repeats = np.tile(random.integers(0, letters, period), times)[:int(random.integers(period, times * period + 1))]
            if random.random() < 0.3:
                repeats[random.integers(len(repeats))] = letters
            words = np.concatenate([words[:at], repeats, words[at:]])
        assert find_runs(words) == all_runs(words.tolist())


def test_the_strongest_run_compares_exactly():
    assert strongest([]) is None
    assert strongest([(9, 50, 10), (4, 25, 5), (4, 10, 2)]) == (4, 10, 2)
    big = 10**17
    assert strongest([(0, 4 * big + 1, big), (1, 4 * big + 2, big)]) == (1, 4 * big + 2, big)


def test_texts_lose_the_repeats_and_odd_rows_are_kept(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, "a b c d " * 5 + "end", "x"), (1, "a b c d " * 5 + "end", "x"), (None, None, "y"), (2, "", None), (3, " \n\t ", None),
            (4, "no\x0brepeats at all", None), (5, f"{long} " * 4, None), (6, "go " * 6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(map(tuple, periodic_runs(docs).collect()), key=str)
    run = lambda *r: ([r], r)
    none = ([], None)
    assert found == sorted([
        (1, 21, *run(0, 20, 4), "a b c d end"), (1, 21, *run(0, 20, 4), "a b c d end"), (None, 0, *none, ""), (2, 0, *none, ""),
        (3, 0, *none, ""), (4, 3, *none, "no repeats at all"), (5, 120_000, *run(0, 120_000, 30_000), long),
        (6, 6, *run(0, 6, 1), "go")], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0
