"""Personal data in documents: strict patterns, and candidate spans judged by boosted trees.

One generator per kind proposes every span that might be personal data written another way, so proposals may
overlap. The trees never see the mark a strict pattern hangs on (a plus, an at sign). They learn from strict
spans without that mark, against numbers whose neighbouring words or check digit say that they are something else.
A span is added only above the score at which held-out examples were right often enough.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashcast.storage import cut_lineage

#: Strict pattern of each kind. Possessive repeats keep long runs linear and off the stack; \G lets an address begin where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_VALUE = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}"

#: What may be the same kind of data without its usual mark or separators.
CANDIDATES = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]\x20?(?i:at)\x20?[)\]]\x20?[A-Za-z0-9-]++"
             r"(?:(?:\.|\x20?[(\[]\x20?(?i:dot)\x20?[)\]]\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}+(?:[(\[]\.[)\]][0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?<![0-9][\x20./_-]{0,2})[0-9](?:[\x20./_-]{0,2}[0-9]){15,18}+(?![\x20./_-]{0,2}[0-9])",
    "phone": r"(?<![A-Za-z0-9+])(?<![0-9+][\x20().-]{1,2})\(?[0-9](?:[\x20().-]{0,2}[0-9]){7,14}+(?![\x20().-]{0,2}[0-9]|[A-Za-z])",
}
KINDS = list(PATTERNS)
MARKS = r"^\+|\x20?[(\[]\x20?(?i:at)\x20?[)\]]\x20?|@"

CONTEXT = 24
PERSONAL = r"(?i)\b(?:tel|telephone|phone|call|fax|mobile|cell|mail|e-mail|email|contact|card|visa|reach|host|address)\b"
#: Words and signs beside a number that say it counts or names something else than a person.
OTHER_BEFORE = (
    r"(?i)(?:\b(?:order|invoice|item|part|page|version|build|isbn|issn|serial|ref|reference|no|nr|number|batch|model|sku|ticket|case|id|code"
    r"|total|sum|price|year|about|line)\b[\x20.:#]{0,3}|[$€£#=/])$"
)
OTHER_AFTER = r"(?i)^\x20?(?:[%$€£]|(?:units|items|pieces|rows|words|times|kg|km|tons|usd|eur|euros|dollars)\b)"

FEATURES = ["kind", "length", "digits", "groups", "spaces", "hyphens", "dots", "brackets", "letters", "luhn", "named"]
PRECISION = 0.98


def matches(text: Column, pattern: str) -> Column:
    """All leftmost matches as an array of (gap, value, after): the text since the last match, the match, and the text up to the next."""
    gaps = F.split(text, pattern, -1)
    return F.arrays_zip(
        gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.slice(gaps, 2, F.size(gaps)).alias("after")
    )


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    reverse = F.split(F.reverse(digits(value)), "")

    def weighed(digit: Column, place: Column) -> Column:
        number = F.coalesce(digit.try_cast("int"), F.lit(0)) * (place % 2 + 1)
        return number - F.when(number > 9, 9).otherwise(0)

    return F.aggregate(F.transform(reverse, weighed), F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    """Whether a strict match of ``kind`` is what it looks like."""
    count = F.char_length(digits(value))
    return (
        F.when(kind == KINDS.index("ip"), value.rlike(IP_VALUE))
        .when(kind == KINDS.index("card"), F.when(count.between(16, 19), luhn(value)).otherwise(False))
        .when(kind == KINDS.index("phone"), count.between(8, 15))
        .otherwise(True)
    )


def proposed_spans(docs: DataFrame) -> DataFrame:
    """A row per document, without a span, and one per strict or candidate span with its place, features and label.

    Each document is searched once per pattern. Places are running sums of the lengths before a match,
    taken over rows, so the work grows with the number of matches however many one document has.
    ``label`` is 1 for strict spans, 0 for candidates that are clearly something else, and null for those to be judged.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = [*PATTERNS.values(), *CANDIDATES.values()]
    searches = F.when(text.rlike(r"@|[0-9]|[(\[]\x20?(?i:at)"), F.sequence(F.lit(-1), F.lit(len(patterns) - 1))).otherwise(F.array(F.lit(-1)))
    found = reduce(lambda done, n: done.when(F.col("search") == n, matches(F.col("text"), patterns[n])), range(1, len(patterns)),
                   F.when(F.col("search") == 0, matches(F.col("text"), patterns[0])))
    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text"))
    rows = numbered.select("*", F.explode(searches).alias("search"))
    rows = rows.select("doc_id", "row", "search", F.posexplode_outer(found).alias("number", "match")).select("doc_id", "row", "search", "number", "match.*")
    rows = rows.filter("value is not null or search = -1")

    value, kind = F.col("value"), F.col("search") % len(KINDS)
    strict = F.col("search").between(0, len(KINDS) - 1)
    plain = F.regexp_replace(value, MARKS, "_")
    count = lambda pattern: F.regexp_count(plain, F.lit(pattern))
    before, after = F.right("gap", F.lit(CONTEXT)), F.left("after", F.lit(CONTEXT))
    named = before.rlike(PERSONAL)
    checked = F.when(kind == KINDS.index("card"), luhn(value)).otherwise(False)
    other = ~named & (before.rlike(OTHER_BEFORE) | after.rlike(OTHER_AFTER)) | ((kind == KINDS.index("card")) & ~checked)
    features = {
        "kind": kind, "length": F.char_length(F.regexp_replace(plain, "^_", "")), "digits": count("[0-9]"), "groups": count("[0-9]++"), "spaces": count(r"\x20"),
        "hyphens": count("-"), "dots": count(r"\."), "brackets": count(r"[()]"), "letters": count("[A-Za-z]"), "luhn": checked, "named": named,
    }
    rows = rows.select(
        "doc_id", "row", "search", "number", strict.alias("strict"), F.when(strict, _valid(kind, value)).otherwise(True).alias("valid"),
        F.when(strict, 1.0).when(other, 0.0).alias("label"),
        (F.char_length("gap") + F.char_length("value")).alias("passed"), F.char_length("value").alias("size"),
        *[F.when(value.isNotNull(), c.cast("float")).alias(name) for name, c in features.items()],
    ).repartition("row")
    end = F.sum("passed").over(Window.partitionBy("row", "search").orderBy("number"))
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).filter("valid")
    # A candidate that a strict span overlaps is known already.
    until = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    since = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    overlapped = (F.max(F.when(F.col("strict"), F.col("end"))).over(until) > F.col("start")) | (
        F.min(F.when(F.col("strict"), F.col("start"))).over(since) < F.col("end")
    )
    known = placed.withColumn("overlapped", F.coalesce(overlapped, F.lit(False)))
    return known.filter("search = -1 or strict or not overlapped").select("doc_id", "row", "strict", "label", "start", "end", *FEATURES)


def accepted_spans(spans: DataFrame, precision: float = PRECISION, seed: int = 5) -> DataFrame:
    """The candidates among ``spans`` that the trees accept.

    Every labelled span counts: half of them, by hash, teach the trees, and the others are held out to find the lowest
    score above which at least ``precision`` of them are personal data. Spans alike in features and label are one
    example of their number's weight. Without examples of both sorts nothing is accepted. Of several kinds proposed
    for one place, that of the highest score is taken.
    """
    candidates, labelled = spans.filter("kind is not null and not strict and label is null"), spans.filter("label is not null")
    held_out = F.pmod(F.xxhash64(F.lit(seed), "row", "start", "kind"), F.lit(2)) == 1
    examples = labelled.groupBy(held_out.alias("held_out"), "label", *FEATURES).agg(F.count("*").cast("double").alias("weight"))
    examples = cut_lineage(examples, "personal-data-examples")
    learned = examples.filter("not held_out")
    if learned.select("label").distinct().count() < 2:
        return candidates.limit(0)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=seed, weightCol="weight").fit(assembler.transform(learned))
    model = PipelineModel([assembler, trees])
    score = F.round(F.element_at(vector_to_array("probability"), 2), 2).alias("score")
    scored = model.transform(examples.filter("held_out")).groupBy(score)
    bands = scored.agg(F.sum("weight"), F.sum(F.col("label") * F.col("weight"))).orderBy(F.desc("score")).collect()
    threshold, seen, right = 2.0, 0.0, 0.0
    for band, count, hits in bands:
        seen, right = seen + count, right + hits
        if right >= precision * seen:
            threshold = band
    best = Window.partitionBy("row", "start", "end").orderBy(F.desc("score"), "kind")
    accepted = model.transform(candidates).select("*", score).filter(F.col("score") >= threshold)
    return accepted.withColumn("place", F.row_number().over(best)).filter("place = 1").select(*spans.columns)


def personal_data(docs: DataFrame, **settings) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    Counts and hash cover the strict spans, ``spans`` lists those and the added ones as
    kind:start:end in code points, end exclusive. Null texts are empty, empty tables give no rows. Rows
    that repeat a doc_id are searched each. Other columns than ``doc_id`` and ``text`` are ignored, whatever their names.
    """
    spans = cut_lineage(proposed_spans(docs.select("doc_id", "text")), "personal-data")
    shown = spans.filter("strict or kind is null").union(accepted_spans(spans, **settings))
    place = F.struct("kind", "start", "end")
    names = F.array(*map(F.lit, KINDS))

    def listed(places: str) -> Column:
        named = lambda x: F.concat_ws(":", F.get(names, x["kind"].cast("int")), x["start"], x["end"])
        return F.array_join(F.transform(F.array_sort(places), named), ",")

    strict = F.col("strict")
    return (
        shown.groupBy("row", "doc_id")
        .agg(
            *[F.count_if(strict & (F.col("kind") == n)).alias(f"n_{kind}") for n, kind in enumerate(KINDS)],
            F.collect_list(F.when(strict, place)).alias("strict_spans"),
            F.collect_list(F.when(F.col("kind").isNotNull(), place)).alias("all_spans"),
        )
        .select("doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2(listed("strict_spans"), 256).alias("base_sha256"), listed("all_spans").alias("spans"))
    )
