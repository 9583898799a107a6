"""Find personal data in texts with DataFrame functions: fixed patterns, then contexts learnt from them.

E-mail addresses, IP addresses, card numbers and telephone numbers are found by
their form. They are the seeds of a bootstrap: the words before a known
identifier make a lexical pattern, and patterns that mostly precede identifiers
reveal unknown ones, such as customer numbers. Patterns and instances form a
graph that is scored in a few rounds: a pattern is as good as the instances it
precedes, an instance as good as its best pattern.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.plans.context import new_work_dir

# Possessive quantifiers never give characters back, which keeps long texts linear. An address may start where
# the last one ended (\G), else only at the start of a run of its characters.
LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must have for a pattern to be tried.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
KINDS = [*PATTERNS, "other"]
# Words that may be identifiers: five characters or more with a digit, or groups of digits between blanks.
LOOSE = (r"(?<![^\s(\"':=#])(?=[A-Za-z/_.-]*+[0-9])(?:[0-9]{2,}+(?:\x20[0-9]{2,}+)++|[0-9A-Za-z][0-9A-Za-z/_.-]{3,}(?<=[0-9A-Za-z]))"
         r"(?![^\s.,;:!?)\"'])")
BLOT = "\u0001"
# Matches of one text whose places are added up at once.
BLOCK = 256


@dataclass(frozen=True)
class Bootstrap:
    """A pattern needs ``seeds`` known identifiers and the confidence ``least`` to reveal others."""

    seeds: int = 5
    least: float = 0.8
    rounds: int = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once, also where ``body`` names it within a lambda."""
    return F.transform(F.array(value), body)[0]


def _sums_before(numbers: Column) -> Column:
    """For an array of numbers, the sum before each and the sum of all; work grows in proportion to the array.

    Sums run within blocks of ``BLOCK`` numbers and then over the blocks, so only short arrays are copied.
    """
    none = F.array(F.lit(0))

    def running(values: Column) -> Column:
        return F.aggregate(values, none, lambda so_far, x: F.concat(so_far, F.array(F.element_at(so_far, -1) + x)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / BLOCK).cast("int")),
                         lambda i: running(F.slice(numbers, i * BLOCK + 1, BLOCK)))
    return _let(blocks, lambda inner: _let(
        running(F.transform(inner, lambda sums: F.element_at(sums, -1))),
        lambda outer: F.flatten(F.transform(inner, lambda sums, i: F.transform(
            F.slice(sums, 1, F.lit(BLOCK)), lambda x: x + outer[i])))))


def _matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, value, context) for the leftmost matches, in code points from 0.

    ``split`` gives the text between the matches, so lengths add up to places.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def found(both: Column) -> Column:
        sizes = F.zip_with(both["value"], both["gap"], lambda value, gap: F.coalesce(F.length(value), F.lit(0)) + F.length(gap))
        return _let(_sums_before(sizes), lambda sums: F.transform(both["value"], lambda value, i: _let(
            sums[i] + F.length(both["gap"][i]), lambda start: F.struct(
                start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"),
                _context(both["gap"][i]).alias("context")))))

    return _let(F.struct(values.alias("value"), gaps.alias("gap")), found)


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _may_have(text: Column, kind: str) -> Column:
    present = text.contains(NEEDS[kind]) if NEEDS[kind] else F.lit(True)
    return present if kind == "email" else present & text.rlike("[0-9]")


def _without(text: Column, kind: str) -> Column:
    """The text with the valid matches of one kind blotted out, each letter by a mark."""

    def without(text: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
        rest = F.zip_with(F.split(text, PATTERNS[kind], -1), values, lambda gap, value: F.concat(gap, F.when(
            value.isNull(), "").when(_is_valid(kind, value), F.repeat(F.lit(BLOT), F.length(value))).otherwise(value)))
        return F.when(_may_have(text, kind), F.array_join(rest, "")).otherwise(text)

    return _let(text, without)


def _spans(text: Column, kind: str) -> Column:
    """Array of (start, kind number, end, value, context) of the valid matches of one kind."""
    number = KINDS.index(kind)
    found = F.filter(_matches(text, PATTERNS[kind]), lambda x: _is_valid(kind, x["value"]))
    shaped = F.transform(found, lambda x: F.struct(
        x["start"], F.lit(number).alias("kind"), x["end"], x["value"], x["context"]))
    return F.when(_may_have(text, kind), shaped).otherwise(_no_spans())


def _no_spans() -> Column:
    return F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string,context:string>>)")


def _context(gap: Column) -> Column:
    """The last two words before an identifier, lowered and without the marks between them and it.

    The text is read backwards, so that a long one is not searched from each of its letters.
    """
    return F.lower(F.reverse(F.regexp_extract(F.reverse(gap), r"^[^\p{L}]{0,3}+(\p{L}++[^\p{L}]{1,3}+\p{L}++)", 1)))


def _good_patterns(seen: DataFrame, rules: Bootstrap) -> DataFrame:
    """Patterns whose instances are mostly identifiers, scored in rounds over the pattern-instance graph.

    ``seen`` has a row for each pattern and instance with ``known`` 1 for seeds.
    """
    edges = seen.where("pattern <> ''").groupBy("pattern", "value").agg(F.max("known").alias("known"))
    # Only patterns with enough seeds can ever count, so the rounds run on few rows.
    able = edges.groupBy("pattern").agg(F.sum("known").alias("seeds")).where(F.col("seeds") >= rules.seeds).select("pattern")
    edges = edges.join(able, "pattern", "left_semi").withColumn("score", F.col("known").cast("double")).checkpoint()
    for _ in range(rules.rounds):
        patterns = edges.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("confidence"))
        best = (edges.join(patterns, "pattern").groupBy("value")
                .agg(F.greatest(F.max("known"), F.max("confidence")).alias("score")))
        edges = edges.drop("score").join(best, "value").checkpoint()
    return (edges.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("confidence"))
            .where(F.col("confidence") >= rules.least).select("pattern"))


def personal_data(docs: DataFrame, rules: Bootstrap = Bootstrap()) -> DataFrame:
    """doc_id, ``base`` and ``spans`` of each row of ``docs`` (doc_id, text).

    Both are arrays of (start, kind, end), kinds being numbers in ``KINDS``, by start and then kind; ``spans`` adds
    the identifiers found by context. Null and empty texts have none. Rows with one doc_id stay separate rows.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "personal")
    text = F.coalesce("text", F.lit(""))
    found = F.array_sort(F.concat(*[_spans(text, kind) for kind in PATTERNS]))
    unknown = text
    for kind in PATTERNS:
        unknown = _without(unknown, kind)
    loose = F.when(text.rlike("[0-9]"), _let(unknown, lambda rest: _matches(rest, LOOSE)))
    (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", found.alias("base"), loose.alias("loose"))
     .write.parquet(f"{folder}/found"))
    rows = spark.read.parquet(f"{folder}/found")
    known = rows.select(F.explode("base").alias("x")).select(
        F.col("x.context").alias("pattern"), F.col("x.value").alias("value"), F.lit(1).alias("known"))
    other = rows.where("size(loose) > 0").select("row", F.explode("loose").alias("x")).select(
        "row", F.col("x.context").alias("pattern"), F.col("x.value").alias("value"), "x.start", "x.end")
    seen = known.union(other.select("pattern", "value", F.lit(0)))
    more = (other.join(_good_patterns(seen, rules), "pattern", "left_semi")
            .groupBy("row").agg(F.collect_set(F.struct("start", F.lit(KINDS.index("other")).alias("kind"), "end")).alias("more")))
    base = F.transform("base", lambda x: F.struct(x["start"], x["kind"], x["end"]))
    return (rows.select("row", "doc_id", base.alias("base")).join(more, "row", "left")
            .select("doc_id", "base", F.array_sort(F.concat("base", F.coalesce("more", F.filter("base", lambda x: F.lit(False)))))
                    .alias("spans")))


def span_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")
