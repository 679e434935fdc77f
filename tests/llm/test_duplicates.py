"""Groups of similar documents, lines and vectors against comparisons of all pairs."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from shopstar.llm.components import components
from shopstar.llm.embedding_pairs import similar_vectors
from shopstar.llm.line_dedup import large_band_pairs, line_bands, sketched, with_hubs, without_repeated_lines


def smallest_reachable(ids, pairs) -> dict:
    """For each id the smallest one it can reach over the pairs."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_chains_and_random_graphs(spark):
    random = np.random.default_rng(5)
    pairs = [tuple(map(int, pair)) for pair in random.integers(0, 300, (200, 2))]
    pairs += [(1000 + (i * 7) % 40, 1000 + (i * 7 + 7) % 40) for i in range(40)] + [(5, 5)]
    found = {row["id"]: row["component"] for row in components(spark.createDataFrame([*pairs, (None, 3)], "a long, b long")).collect()}
    ids = {i for a, b in pairs if a != b for i in (a, b)}
    assert found == smallest_reachable(ids, pairs)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_similar_vectors_equal_all_pairs(spark):
    random = np.random.default_rng(7)
    centres = random.standard_normal((12, 32))
    vectors = [(centre + random.standard_normal(32) * spread).astype(np.float32).tolist() for centre in centres for spread in (0, 0, 0.1, 0.2, 0.3, 0.45)]
    odd = [None, [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, []]
    units = np.array(vectors, float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = units @ units.T >= 0.9
    np.fill_diagonal(close, False)
    groups = smallest_reachable(range(len(vectors)), np.argwhere(close).tolist())
    expected = {i: (int(close[i].sum()), groups[i], groups[i] == i) for i in range(len(vectors))}
    expected |= {len(vectors) + i: (0, len(vectors) + i, True) for i in range(len(odd))}
    table = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<float>").withColumn("links", F.lit("clashes"))
    found = {row["vec_id"]: (row["n_links"], row["component_id"], row["kept"]) for row in similar_vectors(table).collect()}
    assert found == expected
    assert similar_vectors(table.where("false")).count() == 0


def test_repeated_lines_stay_once(spark):
    long_line = "The committee will meet again on the first Monday of the coming month to vote on the plan"
    docs = [
        (1, f"A first line that nothing else repeats\n{long_line}\n\nShort"),
        (2, f"  {long_line}  \nQuite another sentence about rivers and mountains"),
        (3, f"{long_line}.\nShort\nShort\n"),
        (4, None), (5, ""), (6, "\n \n"), (None, long_line),
    ]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("line", F.lit("clashes"))
    result = without_repeated_lines(table)
    assert result.columns == table.columns
    assert {row["doc_id"]: row["text"] for row in result.collect()} == {
        1: docs[0][1], 2: "Quite another sentence about rivers and mountains", 3: "", 4: None, 5: "", 6: "\n \n", None: long_line,
    }
    assert without_repeated_lines(table.where("false")).count() == 0


def test_windows_line_ends_are_white_space(spark):
    docs = [(1, "Yes\r\n\r\nA first paragraph of its own\r\n\r\nEnd"), (2, "Yes\n\t\nSomething quite different again")]
    found = without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [row["text"] for row in found] == [docs[0][1], "\t\nSomething quite different again"]


def test_lines_that_differ_at_word_ends_stay(spark):
    lines = ["Chapter 12", "Chapter 13", "Total revenue: 1234567", "Total revenue: 7654321", "Introduction", "Introductory"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert [row["text"] for row in without_repeated_lines(docs).orderBy("doc_id").collect()] == lines


def test_lines_of_one_template_equal_all_pairs(spark):
    random = np.random.default_rng(8)
    places = random.integers(10, 35, (300, 3)).tolist()  # lines are similar if two of the three numbers are equal
    lines = [f"The parcel left hall {a} of the northern warehouse on truck {b} and waits for its customer behind counter {c} of the post office" for a, b, c in places]
    lines = list(dict.fromkeys(lines))
    sets = [{line[i : i + 9] for i in range(len(line) - 8)} for line in lines]
    ids = range(len(lines))
    pairs = [(a, b) for a in ids for b in ids if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    groups = smallest_reachable(ids, pairs)
    assert 1 < len(set(groups.values())) < len(lines)
    found = without_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).where("text <> ''")
    assert {row["doc_id"] for row in found.collect()} == set(groups.values())


def test_only_likely_pairs_of_a_large_band_have_their_texts_compared(spark):
    random = np.random.default_rng(10)
    places = random.integers(10**6, 10**7, (150, 5))  # made up: lines that share most words, few of them enough
    places[::3, 1:] = places[0, 1:]
    lines = ["The parcel {} left the northern hall {} on a truck {} and waits for its customer {} at counter {} of the office".format(*row) for row in places.tolist()]
    sets = [{line[i : i + 9] for i in range(len(line) - 8)} for line in lines]
    pairs = {(a, b) for a in range(150) for b in range(a + 1, 150) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    texts = sketched(spark.createDataFrame(list(enumerate(lines)), "code long, line string"))
    members = texts.select(F.lit(1).alias("band"), "code", F.col("code").alias("component"), F.lit(True).alias("loose"))
    found = {tuple(row) for row in large_band_pairs(members, texts.select("code", "size", "marks")).collect()}
    assert {row["code"]: row["size"] for row in texts.collect()} == {i: len(x) for i, x in enumerate(sets)}
    assert pairs <= found and len(pairs) > 200 and len(found) <= 50 * 49 // 2  # of 11,175 pairs, those that share four numbers


def test_large_groups_of_similar_lines_meet_several_hubs_in_few_pairs(spark):
    lines = [f"The parcel left the northern hall on a truck and waits for its customer at the counter {i}" for i in range(1000, 1400)]
    met = with_hubs(line_bands(spark.createDataFrame(list(enumerate(lines)), "code long, line string"))).where("members > 300").collect()
    assert {row["code"] for row in met} == set(range(400))
    assert len(met) <= 10 * 400
    assert len({row["hub"] for row in met}) == len({row["band"] for row in met}) > 3


def test_similar_lines_leave_small_intermediate_files(spark, scratch):
    random = np.random.default_rng(9)
    lines = [" ".join(random.integers(10**6, 10**7, 27).astype(str)) for _ in range(4000)]
    docs = spark.createDataFrame(list(enumerate([*lines, *(f"{line} again" for line in lines)])), "doc_id long, text string")

    def written() -> int:
        return sum(file.stat().st_size for file in Path(scratch, "checkpoints").rglob("staged-*/*.parquet"))

    before = written()
    left = {row["doc_id"] for row in without_repeated_lines(docs).where("text <> ''").collect()}
    assert left == set(range(len(lines)))
    assert written() - before < 3 * 2 * sum(map(len, lines))
