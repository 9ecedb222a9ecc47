"""Secrets in texts: known forms, and strings that look drawn at random; DataFrame functions alone.

Known forms are found by pattern. Every other run of at least twenty letters, digits and +/_=- is a
candidate. Its encoding (hexadecimal, letters of one case, with digits or without, or Base64) gives the alphabet that a
random string would draw from, and three tests ask whether it could be one: the chi-squared statistic of
its characters' counts, the number of runs above and below the alphabet's middle, and the correlation of
neighbours. Ordinary words can pass them by chance, mostly short ones. So a candidate also needs evidence
against being a word of its length. In words, a few letters come up often, so that many pairs of letters are
equal, which the chi-squared statistic counts; and letters of a case, digits and signs seldom take turns. How
unlikely a word has so few equal pairs, and so many turns, is bounded by Chernoff's inequality for each, and
the procedure of Benjamini and Hochberg, applied to each band of lengths by itself, bounds the share of false finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import tables

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Found the longest way, so a count of characters in the pattern equals dropping shorter matches.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

#: A test rejects randomness beyond so many standard deviations.
FAR = 3.0
#: In words, at most this share of neighbours differ in kind.
CHANGES = 0.1
#: In words, at least this share of all pairs of letters are equal; they come up in clumps of about so many.
EQUAL = 0.06
CLUMP = 2.0
#: The largest expected share of words among the random strings found in a band of lengths.
FALSE_FINDS = 0.01
#: Chances are rounded up to powers of ten with so many steps each.
STEPS = 10
MASK = "[secret]"


def _spans(text: Column, pattern: str, kind: int, kept: int | None = None) -> Column:
    """Where a pattern matches: (begin, kind, end, match) in code points; `kept` is a group that needs 6 characters.

    The text between the matches and the matches' own lengths add up to the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"),
                         (F.regexp_extract_all(text, F.lit(pattern), F.lit(kept)) if kept else found).alias("group"))
    row = "array<struct<begin: bigint, kind: int, end: bigint, match: string>>"

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.char_length(x["gap"])
        end = begin + F.coalesce(F.char_length(x["match"]), F.lit(0))
        span = F.struct(begin.alias("begin"), F.lit(kind).alias("kind"), end.alias("end"), x["match"].alias("match"))
        good = x["match"].isNotNull() & (F.char_length(x["group"]) >= 6)
        return F.struct(end.alias("at"), F.when(good, F.array_append(state["all"], span)).otherwise(state["all"]).alias("all"))

    zero = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(row).alias("all"))
    return F.when(text.rlike(pattern), F.aggregate(parts, zero, step, lambda state: state["all"])).otherwise(F.array().cast(row))


def _kind_of(letter: Column) -> Column:
    return F.when(letter.rlike("[0-9]"), 0).when(letter.rlike("[a-z]"), 1).when(letter.rlike("[A-Z]"), 2).otherwise(3)


def _evidence(match: Column) -> Column:
    """How unlikely a candidate is as a word, in STEPS of powers of ten; -1 if a test rejects randomness."""
    digits, lower, upper = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    bare = F.rtrim(match, F.lit("="))
    alphabet = (F.when(bare.rlike("^[0-9a-f]+$"), F.lit(digits + lower[:6])).when(bare.rlike("^[0-9A-F]+$"), F.lit(digits + upper[:6]))
                .when(bare.rlike("^[a-z]+$"), F.lit(lower)).when(bare.rlike("^[A-Z]+$"), F.lit(upper))
                .when(bare.rlike("^[0-9a-z]+$"), F.lit(digits + lower)).when(bare.rlike("^[0-9A-Z]+$"), F.lit(digits + upper))
                .otherwise(F.lit(digits + upper + lower + "+/_-=")))

    def judge(x: Column) -> Column:
        letters, size = x["letters"], F.size(x["letters"]).cast("double")
        width = F.least(F.char_length(x["alphabet"]), F.lit(64)).cast("double")
        places = F.transform(letters, lambda c: F.instr(x["alphabet"], c).cast("double"))
        add = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        # Uniform counts: the statistic is about normal even where most letters are missing.
        squares = add(F.transform(F.array_distinct(letters), lambda c: F.pow(F.size(F.filter(letters, lambda d: d == c)).cast("double"), F.lit(2.0))))
        uniform = (squares * width / size - size - (width - 1)) / F.sqrt(2 * (width - 1))
        pairs = lambda values: F.zip_with(F.slice(values, F.lit(1), F.size(values) - 1), F.slice(values, F.lit(2), F.size(values) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        high = F.transform(places, lambda p: (p > width / 2).cast("int"))
        above = add(F.transform(high, lambda h: h.cast("double")))
        mean = 2 * above * (size - above) / size
        turns = F.size(F.filter(pairs(high), lambda p: p["a"] != p["b"])).cast("double")
        runs = (turns - mean) / F.sqrt(F.greatest(mean * (mean - 1) / (size - 1), F.lit(1e-9)))
        middle = add(places) / size
        spread = add(F.transform(places, lambda p: F.pow(p - middle, F.lit(2.0))))
        serial = add(F.transform(pairs(places), lambda p: (p["a"] - middle) * (p["b"] - middle))) / F.greatest(spread, F.lit(1e-9)) * F.sqrt(size)
        rate = F.size(F.filter(pairs(F.transform(letters, _kind_of)), lambda p: p["a"] != p["b"])) / (size - 1)
        part = lambda p, q: F.when(p > 0, p * F.ln(p / q)).otherwise(0.0)
        chance = F.when(rate > CHANGES, (size - 1) * (part(rate, F.lit(CHANGES)) + part(1 - rate, F.lit(1 - CHANGES)))).otherwise(0.0)
        equal, usual = (squares - size) / 2, size * (size - 1) / 2 * EQUAL
        few = F.when(equal < usual, (usual - equal + F.when(equal > 0, equal * F.ln(equal / usual)).otherwise(0.0)) / CLUMP).otherwise(0.0)
        random = (F.abs(uniform) <= FAR) & (F.abs(runs) <= FAR) & (F.abs(serial) <= FAR) & (above > 0) & (above < size)
        return F.when(random, F.floor((chance + few) / F.ln(F.lit(10.0)) * STEPS).cast("int")).otherwise(-1)

    # A one-element array names the letters once, so that they aren't taken apart again for every use.
    judged = F.transform(F.array(F.struct(F.split(bare, "").alias("letters"), alphabet.alias("alphabet"))), judge)[0]
    return F.when(F.char_length(bare) >= 16, judged).otherwise(-1)


def _band(match: Column) -> Column:
    """Lengths are judged in bands that double: 20 to 31, 32 to 63, and so on."""
    return F.floor(F.log2(F.char_length(match))).cast("int")


def _cutoffs(found: DataFrame, name: str) -> dict[int, int]:
    """For each band of lengths, the least evidence that keeps false finds in bounds.

    Counts by band and step of evidence are all that is needed; a string is a few dozen of either at most.
    """
    tried = found.select(F.explode(name).alias("x")).groupBy("x.band", "x.evidence").agg(F.count("*").alias("n"))
    total = Window.partitionBy("band")
    ranked = tried.withColumn("m", F.sum("n").over(total)).withColumn("rank", F.sum("n").over(total.orderBy(F.desc("evidence"))))
    holds = F.pow(F.lit(10.0), -F.col("evidence") / STEPS) <= FALSE_FINDS * F.col("rank") / F.col("m")
    return {r.band: r.least for r in ranked.where(holds & (F.col("evidence") > 0)).groupBy("band").agg(F.min("evidence").alias("least")).collect()}


def scan(docs: DataFrame, text: str = "text", to: str = "secrets") -> DataFrame:
    """Adds the column `to`: every secret's begin, kind (a place in KINDS) and end, in order; end is exclusive.

    Places count code points. assign: a name such as password, a colon or equals sign, and a value of at least
    6 characters. access: AKIA and at least 16 capitals or digits. hex: at least 24 hexadecimal digits. random:
    other strings that pass the tests; they don't overlap the rest. A null or empty text has none. Every row stays.
    """
    own, more = tables.fresh("known_secrets", docs), tables.fresh("candidates", docs)
    held = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(_spans(held, ASSIGN, 0, kept=2), _spans(held, ACCESS, 1), _spans(held, HEX, 2))
    other = F.filter(_spans(held, CANDIDATE, 3), lambda x: ~F.exists(own, lambda y: (y["begin"] < x["end"]) & (x["begin"] < y["end"])))
    judged = F.transform(other, lambda x: F.struct(x["begin"].alias("begin"), x["kind"].alias("kind"), x["end"].alias("end"),
                                                   _band(x["match"]).alias("band"), _evidence(x["match"]).alias("evidence")))
    plain = lambda spans: F.transform(spans, lambda x: F.struct(x["begin"].alias("begin"), x["kind"].alias("kind"), x["end"].alias("end")))
    found = tables.stored(docs.withColumn(own, plain(known)).withColumn(more, judged), "secrets")
    least = _cutoffs(found, more)

    def holds(x: Column) -> Column:
        return F.coalesce(*(F.when(x["band"] == band, x["evidence"] >= cut) for band, cut in least.items()), F.lit(False))

    return found.withColumn(to, F.array_sort(F.concat(own, plain(F.filter(more, holds))))).drop(*{own, more} - {to})


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["begin"], x["end"])), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts of the known forms, a digest of their places, and all places."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = scan(docs).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint")
    known = F.filter("secrets", lambda x: x["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"), count(3).alias("n_random"))


def masked(docs: DataFrame) -> DataFrame:
    """The same rows with every secret in `text` replaced by MASK; n_chars, if there is one, follows the text."""
    spans = tables.fresh("secrets", docs)
    text = F.col("text")

    def step(state: Column, x: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (x["begin"] - state["at"]).cast("int"))
        return F.when(x["begin"] >= state["at"], F.struct(x["end"].alias("at"), F.array_append(state["parts"], F.concat(gap, F.lit(MASK))).alias("parts"))).otherwise(
            F.struct(F.greatest(x["end"], state["at"]).alias("at"), state["parts"].alias("parts")))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(spans, start, step, lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.char_length(text))))
    found = scan(docs, to=spans).withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(text))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size(spans) > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return found.select(*docs.columns)
