"""Secrets in texts: known shapes, and strings that look drawn at random.

Two Markov models of characters, one of random strings and one of ordinary
words, names and paths, are counted from labelled samples. A long string with
a letter whose log-likelihood ratio favours the random model is a secret too. Everything is column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shapes of secrets: a value assigned to a telling name (group 2), a cloud access key, a hex digest or key.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Strings that the character models judge: 16 or more characters, a letter among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}"
# Ordinary strings to learn from; a longer run is data, not a name.
NAME = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,100}+(?![A-Za-z0-9+/_=-])"
KINDS = ("assign", "access", "hex", "random")

#: Characters that the models tell apart; all others are one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
_SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"


def _matches(text: Column, pattern: str, rank: int) -> Column:
    """Start, end (exclusive) and value of every match, in code points."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), piece["hit"].alias("value"))
        return F.struct(end.alias("at"), F.when(piece["hit"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span))).alias("found"))

    none = F.array().cast(_SPAN)
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Spans of the known shapes, by start and then kind."""
    assigned = F.filter(_matches(text, ASSIGNED, 0), lambda x: F.char_length(F.regexp_extract(x["value"], ASSIGNED, 2)) >= 8)
    return F.sort_array(F.concat(assigned, _matches(text, ACCESS_KEY, 1), _matches(text, HEX, 2)))


def _places(value: Column) -> Column:
    """Place in the alphabet of each character, 0 for any other."""
    return F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(ALPHABET)))


def character_model(samples: DataFrame, value_col: str = "value", random_col: str = "random",
                    count_col: str = "n") -> list[float]:
    """Log-likelihood ratio (random against ordinary) of each pair of neighbouring characters.

    ``samples`` holds labelled strings, each counted ``count_col`` times, or once if there is no such column. Pairs are counted in Spark; only the
    table of pairs, 63 by 63 at most, comes to the driver. Null values and
    labels are left out.
    """
    n = len(ALPHABET) + 1
    times = F.col(count_col) if count_col in samples.columns else F.lit(1)
    places = samples.filter(F.col(random_col).isNotNull()).select(F.col(random_col).alias("random"), times.alias("n"), _places(F.col(value_col)).alias("p"))
    pairs = places.select("random", "n", F.explode(F.expr("transform(sequence(1, greatest(size(p) - 1, 1)), i -> struct(p[i - 1] as a, p[i] as b))")).alias("x"))
    counts = pairs.filter("x.b is not null").groupBy("random", "x.a", "x.b").agg(F.sum("n")).collect()
    seen = {True: [[0] * n for _ in range(n)], False: [[0] * n for _ in range(n)]}
    for random, a, b, count in counts:
        seen[bool(random)][a][b] += count

    def chances(rows: list[list[int]]) -> list[list[float]]:
        """Chance of each next character; where a character is rare, that of the next one overall."""
        total = sum(map(sum, rows))
        overall = [(sum(column) + 0.5) / (total + 0.5 * n) for column in zip(*rows)]
        return [[(x + 5 * share) / (sum(row) + 5) for x, share in zip(row, overall)] for row in rows]

    share = {k: chances(rows) for k, rows in seen.items()}
    return [math.log(r / o) for a, b in zip(share[True], share[False]) for r, o in zip(a, b)]


def _likelihood_ratio(value: Column, model: list[float]) -> Column:
    n = len(ALPHABET) + 1
    table = F.array(*[F.lit(round(x, 4)) for x in model])

    def step(state: Column, place: Column) -> Column:
        gain = F.when(state["last"] < 0, 0.0).otherwise(F.get(table, state["last"] * n + place))
        return F.struct(place.alias("last"), (state["sum"] + gain).alias("sum"))

    return F.aggregate(_places(value), F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), step, lambda state: state["sum"])


def labelled_strings(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Labelled samples from all texts: ``value``, ``random`` and ``n``, the number of times it occurs.

    Ordinary are the words, names and paths of the texts outside known shapes
    of secrets, each also joined to a date, as texts may lack such names. Random are digests in hex,
    in base 64 and in small letters; they do not depend on the texts.
    """
    bare = F.regexp_replace(F.regexp_replace(F.col(text_col), ASSIGNED, " "), f"{ACCESS_KEY}|{HEX}", " ")
    day = F.date_add(F.lit("2000-01-01").cast("date"), F.pmod(F.hash("value"), F.lit(10_000)))
    names = (texts.select(F.explode(F.regexp_extract_all(bare, F.lit(NAME), F.lit(0))).alias("value")).groupBy("value").agg(F.count("*").alias("n"))
             .select(F.explode(F.array("value", F.concat(F.lit("-"), "value", F.date_format(day, "-yyyy-MM-dd/yyyy/MM/dd/")))).alias("value"), "n"))
    numbers = texts.sparkSession.range(0, 10_000, 1, 1)
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    spelled = F.array(F.base64(digest), F.lower(F.hex(digest)), F.regexp_replace(F.lower(F.base64(digest)), "[^a-z]", ""))
    drawn = numbers.select(F.explode(spelled).alias("value"), F.lit(1).cast("long").alias("n"))
    return names.withColumn("random", F.lit(False)).unionByName(drawn.withColumn("random", F.lit(True)))


def find_secrets(text: Column, model: list[float], threshold: float = 12.0) -> Column:
    """All secrets of a text as an array of ``start, rank, end, value``, by start and then kind.

    ``rank`` is the place in ``KINDS``. Strings found by the character models
    are added where no known shape lies; ``threshold`` is the least
    log-likelihood ratio. A null text has no secrets.
    """
    text = F.coalesce(text, F.lit(""))
    likely = F.filter(_matches(text, CANDIDATE, 3), lambda x: _likelihood_ratio(x["value"], model) >= threshold)
    return F.transform(F.array(F.struct(known_secrets(text).alias("known"), likely.alias("likely"))), lambda s: F.sort_array(F.concat(
        s["known"], F.filter(s["likely"], lambda x: ~F.exists(s["known"], lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"]))))))[0]


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["rank"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans become one."""
    def step(state: Column, x: Column) -> Column:
        fresh = x["start"] >= state["at"]
        kept = F.when(fresh, F.concat(state["kept"], F.substr(text, state["at"] + 1, x["start"] - state["at"]), F.lit(mask))).otherwise(state["kept"])
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), kept.alias("kept"))

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("kept")), step, lambda s: F.concat(s["kept"], F.substr(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
