"""SimHash fingerprints of texts, and the search for fingerprints a few bits apart.

Every run of five words votes, as often as it occurs, on each of 128 bits with
the bits of its own hash; the majority sets the fingerprint. Texts that share
most runs agree in most bits. All of it is column expressions: two 32-bit
counters share each 64-bit sum, which no text that fits a string can overflow.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS, SHINGLE = 128, 5
_PAIR = 0x0000000100000001


def word_runs(text: Column, size: int = SHINGLE) -> Column:
    """Every run of ``size`` words as an array of structs; a shorter text is one run."""
    words = F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    return F.transform(F.array(words), lambda w: F.arrays_zip(*[
        F.slice(w, F.lit(i + 1), F.greatest(F.size(w) - size + 1, F.lit(1))).alias(f"w{i}") for i in range(size)]))[0]


def fingerprint(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``sha256`` and ``fingerprint`` (32 hex digits).

    Returns one row for each input row, with its other columns. Equal texts
    have equal fingerprints; that of a null, empty or blank text is all zeros.
    The other columns travel with every word, so keep them few and short.
    """
    keys = [c for c in texts.columns if c != text_col]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    runs = (texts.select(*keys, F.sha2(text, 256).alias("sha256"), word_runs(text).alias("_runs"))
            .select(*keys, "sha256", F.greatest(F.size("_runs"), F.lit(1)).alias("_size"), F.explode_outer("_runs").alias("_run"))
            .select(*keys, "sha256", "_size", F.when(F.col("_run.w0").isNotNull(), F.xxhash64(*[f"_run.w{i}" for i in range(SHINGLE)])).otherwise(0).alias("_h0"))
            .withColumn("_h1", F.when(F.col("_h0") != 0, F.xxhash64("_h0")).otherwise(0)))
    votes = runs.groupBy(*keys, "sha256", "_size").agg(F.count("*").alias("_n"), *[
        F.sum(F.shiftrightunsigned(f"_h{h}", j).bitwiseAND(F.lit(_PAIR))).alias(f"_v{h}_{j}") for h in (0, 1) for j in range(32)])

    def word(h: int, shift: int) -> Column:
        bits = [F.when(F.shiftright(f"_v{h}_{j}", shift).bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("_n"), F.lit(1 << j)).otherwise(F.lit(0)).cast("long") for j in range(32)]
        return F.lpad(F.lower(F.hex(sum(bits[1:], bits[0]))), 8, "0")

    copies = F.sequence(F.lit(1), (F.col("_n") / F.col("_size")).cast("int"))  # equal rows were counted together
    return (votes.select(*keys, "sha256", F.concat(*[word(h, shift) for h in (0, 1) for shift in (32, 0)]).alias("fingerprint"), copies.alias("_copies"))
            .withColumn("_copies", F.explode("_copies")).drop("_copies"))


def _half(value: Column, i: int) -> Column:
    """Unsigned 32 bits of a fingerprint as a long."""
    return F.conv(F.substring(value, 8 * i + 1, 8), 16, 10).cast("long")


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    bits = [F.bit_count(_half(a, i).bitwiseXOR(_half(b, i))) for i in range(4)]
    return sum(bits[1:], bits[0])


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, 0 for unrelated or opposite ones: the cosine that the differing bits suggest."""
    return F.greatest(F.cos(distance(a, b) * (3.141592653589793 / BITS)), F.lit(0.0))


def near_fingerprints(fingerprints: DataFrame, radius: int = 6, column: str = "fingerprint") -> DataFrame:
    """Every pair of distinct fingerprints at most ``radius`` bits apart: ``a, b, bits``, with a < b.

    The bits fall into ``radius + 2`` blocks, of which two at least are equal
    in such a pair. One table for each choice of two blocks, keyed by them,
    therefore holds every pair side by side. Equal fingerprints are one row
    here, so their number does not matter; nulls are left out.
    """
    digits = BITS // 4
    cuts = [round(i * digits / (radius + 2)) for i in range(radius + 3)]
    block = [F.substring("a", s + 1, e - s) for s, e in zip(cuts, cuts[1:])]
    tables = F.array(*[F.concat(F.lit(f"{i}.{j}."), block[i], block[j]) for i, j in combinations(range(radius + 2), 2)])
    keyed = fingerprints.select(F.col(column).alias("a")).filter("a is not null").distinct().select("a", F.explode(tables).alias("key"))
    return (keyed.join(keyed.select(F.col("a").alias("b"), "key"), "key").filter("a < b")
            .withColumn("bits", distance(F.col("a"), F.col("b"))).filter(F.col("bits") <= radius).select("a", "b", "bits").distinct())
