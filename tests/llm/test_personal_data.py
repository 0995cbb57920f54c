"""Personal data against Python's own search, and data written without its usual marks. All of it is made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from cashcast.llm.personal_data import FEATURES, accepted_spans, personal_data

SCHEMA = "doc_id long, text string, row long, kind string, start string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def documents(spark, texts):
    return spark.createDataFrame([(n, text, 1, "x", "y") for n, text in enumerate(texts)], SCHEMA)


def luhn(number):
    return sum(sum(divmod(int(d) * (1 + place % 2), 10)) for place, d in enumerate(reversed(number))) % 10 == 0


def base_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in m[0].split(".")),
                "card": 16 <= len(number) <= 19 and luhn(number), "phone": 8 <= len(number) <= 15,
            }
            if valid[kind]:
                yield f"{kind}:{m.start()}:{m.end()}"


def test_strict_spans_match_brute_force(spark):
    rng = random.Random(3)
    parts = ["a.b@c.de", "@", "x", "é", "𝒳", " ", "+1 555 010 0000", "1.2.3.4", ".", "-", "4111 1111 1111 1111", "7", "300", "(0)", "\n", "+", "a@b", ".c"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(1500)] + [None, "", "a" * 50_000, "a.b@c.de, " * 20_000]
    found = {r.doc_id: r for r in personal_data(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        wanted = list(base_spans(text or ""))
        assert found[n].base_sha256 == hashlib.sha256(",".join(wanted).encode()).hexdigest(), text[:200]
        assert [found[n][f"n_{kind}"] for kind in PLAIN] == [sum(w.startswith(kind) for w in wanted) for kind in PLAIN]
        assert set(wanted) <= {*found[n].spans.split(","), ""}


def test_data_without_its_marks_is_added(spark):
    """Phones without a plus and spelled-out addresses are found; order numbers and failed check digits are not."""
    rng = random.Random(4)
    some = lambda k: "".join(rng.choices("0123456789", k=k))
    name = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) + rng.choice(["", "", "7", "12"])
    texts = []
    for _ in range(300):
        texts += [f"you can call +1 {some(3)} {some(3)} {some(4)} today", f"write to {name()}.{name()}@{name()}.example please", f"we sent order {some(11)} on Monday"]
    asked = ["just call 1 555 010 0000 today", "write to ann.b [at] mail.example please", "we sent order 15550100000 on Monday"]
    found = {r.doc_id: r.spans for r in personal_data(documents(spark, texts + asked)).collect()}
    assert [found[len(texts) + n] for n in range(3)] == ["phone:10:24", "email:9:32", ""]
    assert all(found[n] == "" for n in range(2, len(texts), 3))


def test_every_labelled_span_teaches(spark):
    """Sixteen examples among 400,000 are enough to accept a candidate like them."""
    rare = F.col("id") % 25_000 == 0
    spans = spark.range(400_001).select(
        F.lit(1).alias("doc_id"), F.col("id").alias("row"), F.lit(False).alias("strict"), F.when(F.col("id") < 400_000, rare.cast("double")).alias("label"),
        F.lit(0).alias("start"), F.lit(9).alias("end"), *[F.when(rare & F.lit(name == "dots"), 3.0).otherwise(0.0).cast("float").alias(name) for name in FEATURES],
    )
    assert [r.row for r in accepted_spans(spans).collect()] == [400_000]
