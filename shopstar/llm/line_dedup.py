"""Removal of repeated lines, also slightly changed ones, across all documents.

A line's signature is the smallest hash of parts of its character shingles in several orders.
Lines that share a band of their signatures are first compared with one line among them
by the exact Jaccard similarity of their shingles. Lines of a band that are still apart are
then compared with each other. Sketches of fixed size first rule out pairs
that can't be similar, so few texts meet. Links join lines into components, and one line of
each stays. Everything runs as DataFrame operations, and lines travel as hashes until a
comparison needs their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.components import components
from shopstar.llm.staging import staged
from shopstar.sources.tables import read_table

#: Least part of the shingles in either of two similar lines that both hold.
PERCENT = 80
#: Nine characters from every character on, or the whole of a shorter line.
SHINGLES = r"(?s)(?=(.{9}|^.{1,8}\z))."
LENGTH = 9
#: Parts of a line's shingles, bands of each part, and minima in a band.
PARTS, BANDS, ROWS = 5, 2, 3
WORDS = 1 << 17
#: Most lines of a band that are compared pair by pair.
SMALL = 32
#: Words of 64 bits in a line's sketch.
MARKS = 16
#: White space around lines, which also ends lines of Windows texts.
WHITE = " \t\r\x0b\x0c"


def shingles(line: Column) -> Column:
    """Shingles of a line; one too short for any is a shingle itself."""
    return F.regexp_extract_all(line, F.lit(SHINGLES), F.lit(1))


def shingle_set(line: Column) -> Column:
    """Hashes of the distinct shingles of a line."""
    return F.array_distinct(F.transform(shingles(line), lambda piece: F.xxhash64(piece)))


def lines_of(docs: DataFrame) -> DataFrame:
    """``(id, place, line, code)`` of every line with more than white space in it."""
    rows = docs.where("id IS NOT NULL").select("id", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    return rows.withColumn("line", F.trim(F.col("line"), F.lit(WHITE))).where("line <> ''").withColumn("code", F.xxhash64("line"))


def line_bands(lines: DataFrame) -> DataFrame:
    """``(band, code)``: the buckets in which lines meet; equal lines are one.

    A line's shingles are dealt into a few parts by their hash, and each part has bands of
    its own. So a shingle takes part in few minima, and a change leaves most parts as they were.
    """
    width = 4 * LENGTH  # UTF-32 has four bytes for every character
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length("wide") - (width - 1), F.lit(1)), F.lit(4))
    wide = lines.select("code", F.encode("line", "UTF-32").alias("wide"))
    hashed = wide.select("code", "wide", F.explode(starts).alias("start")).select("code", F.hash(F.col("wide").substr(F.col("start"), F.lit(width))).alias("hash"))
    orders = [F.shiftleft(F.lit(i), 29) for i in range(BANDS * ROWS)]  # each begins in another eighth of all hashes
    least = [F.min(order.bitwiseXOR(F.col("hash"))).alias(f"least{i}") for i, order in enumerate(orders)]
    signed = hashed.groupBy("code", F.pmod(F.shiftright("hash", 8), F.lit(PARTS)).alias("part")).agg(*least)
    bands = [F.xxhash64("part", F.lit(i), *(f"least{i * ROWS + j}" for j in range(ROWS))) for i in range(BANDS)]
    return signed.select("code", F.explode(F.array(*bands)).alias("band"))


def only_marked(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Lines whose code may be among the given ones, by a table of bits of fixed size.

    The table has at most ``WORDS`` rows of 64 bits, so it can go to every worker. It lets a
    few others pass, which a join removes afterwards.
    """
    word, bit = F.pmod("code", F.lit(WORDS)), F.pmod(F.shiftright("code", 40), F.lit(64)).cast("int")
    marks = codes.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    marked = lines.withColumn("word", word).withColumn("bit", bit).join(F.broadcast(marks), "word")
    return marked.where(F.expr("shiftrightunsigned(bits, bit) & 1L") == 1).drop("word", "bit", "bits")


def sketched(texts: DataFrame) -> DataFrame:
    """Add to ``(code, line)`` rows the number of shingles as ``size``, and a sketch of them as ``marks``.

    A shingle flips one of the sketch's bits, so two sketches differ in no more bits than
    there are shingles in one of the lines alone.
    """
    pieces = texts.select("code", F.explode(shingle_set(F.col("line"))).alias("piece"))
    pieces = pieces.select("code", F.pmod("piece", F.lit(MARKS)).alias("word"), F.pmod(F.shiftright("piece", 32), F.lit(64)).cast("int").alias("bit"))
    pieces = pieces.select("code", "word", F.expr("shiftleft(1L, bit)").alias("mark"))
    marks = [F.bit_xor(F.when(F.col("word") == i, F.col("mark")).otherwise(0)).alias(f"mark{i}") for i in range(MARKS)]
    marked = pieces.groupBy("code").agg(F.count("*").alias("size"), *marks)
    return texts.join(marked.select("code", "size", F.struct(*(f"mark{i}" for i in range(MARKS))).alias("marks")), "code")


def may_be_similar(one: str, two: str) -> Column:
    """Whether the sizes and sketches of two lines leave room for enough common shingles; never false for similar lines."""
    sizes = [F.col(f"{side}.size") for side in (one, two)]
    least = PERCENT * (sizes[0] + sizes[1])
    differing = sum((F.bit_count(F.col(f"{one}.marks.mark{i}").bitwiseXOR(F.col(f"{two}.marks.mark{i}"))) for i in range(MARKS)), F.lit(0))
    return ((100 + PERCENT) * F.least(*sizes) >= least) & ((100 + PERCENT) * (sizes[0] + sizes[1] - differing) >= 2 * least)


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``(a, b)`` pairs of codes whose lines share enough shingles; only likely ones have their texts compared."""
    sketches = texts.select("code", "size", "marks")
    likely = pairs.join(sketches.alias("one"), F.col("a") == F.col("one.code")).join(sketches.alias("two"), F.col("b") == F.col("two.code"))
    likely = likely.where(may_be_similar("one", "two")).select("a", "b", (F.col("one.size") + F.col("two.size")).alias("sizes"))
    likely = likely.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a")  # few bytes, but much to compute
    near = likely.join(texts.select(F.col("code").alias("a"), F.col("line").alias("one")), "a")
    near = near.join(texts.select(F.col("code").alias("b"), F.col("line").alias("two")), "b")
    common = F.size(F.array_intersect(shingle_set(F.col("one")), shingle_set(F.col("two"))))
    return near.where((100 + PERCENT) * common >= PERCENT * F.col("sizes")).select("a", "b")


def large_band_pairs(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """``(a, b)`` codes of different ``component`` that share a ``band`` and may be similar, at least one of them ``loose``."""
    rows = staged(members.join(sketches, "code"))
    one, two = rows.where("loose").alias("one"), rows.alias("two")
    once = (F.col("one.code") < F.col("two.code")) | (~F.col("two.loose") & (F.col("one.code") != F.col("two.code")))
    met = one.join(two, (F.col("one.band") == F.col("two.band")) & (F.col("one.component") != F.col("two.component")) & once & may_be_similar("one", "two"))
    return met.select(F.least("one.code", "two.code").alias("a"), F.greatest("one.code", "two.code").alias("b")).distinct()


def small_band_pairs(met: DataFrame) -> DataFrame:
    """``(a, b)`` codes of different ``component`` that share a band of at most ``SMALL`` lines."""
    groups = met.where(F.col("members") <= SMALL).groupBy("band").agg(F.collect_list(F.struct("component", "code")).alias("lines"))
    pairs = groups.select("lines", F.explode("lines").alias("one")).select("one", F.explode("lines").alias("two"))
    return pairs.where("one.component < two.component").select(F.least("one.code", "two.code").alias("a"), F.greatest("one.code", "two.code").alias("b")).distinct()


def with_hubs(bands: DataFrame) -> DataFrame:
    """``(band, code, members, hub)``: the line of each shared band that all others there are compared with first.

    Large groups of similar lines share many bands. There each band has a hub of its own, so a
    line meets several, and no more pairs are made than there are rows.
    """
    band = Window.partitionBy("band")
    least, other = F.min("code").over(band), F.min_by("code", F.xxhash64("code", "band")).over(band)
    met = bands.select("band", "code", F.count("*").over(band).alias("members"), least.alias("least"), other.alias("other")).where("members > 1")
    return met.select("band", "code", "members", F.when(F.col("members") > SMALL, F.col("other")).otherwise(F.col("least")).alias("hub"))


def line_links(lines: DataFrame) -> DataFrame:
    """``(a, b)`` codes of different similar lines that join all similar lines which share a band."""
    met = staged(with_hubs(line_bands(lines)))
    pairs = met.where("code <> hub").select(F.least("hub", "code").alias("a"), F.greatest("hub", "code").alias("b"))
    pairs = staged(pairs.distinct())
    codes = pairs.select(F.explode(F.array("a", "b")).alias("code")).distinct()
    texts = only_marked(lines.select("code", "line"), codes).groupBy("code").agg(F.first("line").alias("line")).join(codes, "code", "left_semi")
    texts = staged(sketched(staged(texts)))
    links = staged(similar(pairs, texts))
    groups = components(links).select(F.col("id").alias("code"), "component")
    groups = staged(texts.select("code").join(groups, "code", "left").withColumn("component", F.coalesce("component", "code")))
    met = met.where("members > 2 AND code <> hub").join(groups, "code")
    links = links.union(similar(staged(small_band_pairs(met)), texts))
    large = staged(met.where(F.col("members") > SMALL))
    placed = large.join(groups.select(F.col("code").alias("hub"), F.col("component").alias("near")), "hub")
    placed = placed.select("band", "code", "component", (F.col("component") != F.col("near")).alias("loose"))  # all others of a band are joined already
    return links.union(similar(staged(large_band_pairs(placed, texts.select("code", "size", "marks"))), texts))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(id, places)``: for each ``(id, text)`` row the lines, from 0, that an earlier line repeats."""
    lines = lines_of(docs)
    groups = components(line_links(lines)).select(F.col("id").alias("code"), "component")
    first = lines.groupBy("code").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("n"))
    known = staged(first.join(groups, "code", "left").where("n > 1 OR component IS NOT NULL").withColumn("component", F.coalesce("component", "code")))
    kept = known.groupBy("component").agg(F.min("first").alias("kept"))
    known = staged(known.select("code", "component").join(staged(kept), "component").select("code", "kept"))
    again = lines.select("id", "place", "code").join(known, "code").where(F.struct("id", "place") != F.col("kept"))
    return again.groupBy("id").agg(F.collect_set("place").alias("places"))


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, their texts without lines that repeat an earlier one.

    Lines are equal apart from white space around them, or similar. Of each group the one
    in the smallest id stays, the first there. Blank lines and null texts stay as they are.
    Rows with the same id are one document; a row with a null id is not changed.
    """
    places = repeated_lines(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    joined = docs.alias("docs").join(places.alias("again"), F.col(f"docs.{id_column}") == F.col("again.id"), "left")
    lines = F.filter(F.split(f"docs.{text_column}", "\n", -1), lambda line, i: ~F.array_contains("again.places", i))
    text = F.when(F.col("again.places").isNull(), F.col(f"docs.{text_column}")).otherwise(F.array_join(lines, "\n"))
    return joined.select(*(text.alias(name) if name == text_column else F.col(f"docs.`{name}`") for name in docs.columns))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with one line left of each group of similar lines."""
    return without_repeated_lines(read_table(spark, sf_dir, "documents"))
