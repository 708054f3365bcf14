"""Personal data in texts, found by labelers that vote and an aggregation that weighs them.

Candidates come from wide patterns. Several labelers each say yes, no or
nothing about a candidate: a strict pattern, a gazetteer (known domain ends,
calling codes, card prefixes, key words) and the words around it. How far each
labeler can be trusted is not known, so expectation-maximisation estimates it
from how they agree over all documents, without labelled data. The resulting
probabilities then train a naive Bayes classifier on the candidates' shape and
surroundings, which gives the final verdict on each span. Candidates of the
strict patterns are always kept.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import let, stored

KINDS = ["email", "ip", "card", "phone", "secret"]

#: Strict patterns. Where a pattern could start inside a run of its own
#: characters, only the run's start is tried, which finds the same matches.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A cheap sign that a text can hold a match at all.
SIGNS = {
    "email": r"@[A-Za-z0-9-]",
    "ip": r"[0-9]\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){15}",
    "phone": r"\+[0-9]",
}
#: Wider patterns: written-out addresses, national numbers, short cards, assigned keys.
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,5}",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9+.])[0-9]{4}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}(?![0-9])",
    "phone": r"(?<![0-9+) ])(?:\([0-9]{2,5}\) ?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "secret": r"(?i)(?<![a-z0-9])(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9_/+.-]{12,}+",
}
WIDE_SIGNS = {
    "email": r"[(\[]at[)\]]",
    "ip": r":[0-9A-Fa-f]{1,4}:",
    "card": r"[0-9]{4}",
    "phone": r"[0-9][\x20.-][0-9]{4}",
    "secret": r"[=:]\s{0,3}[\"']?[A-Za-z0-9_/+.-]{12}",
}
#: Known domain ends, calling codes, card issuer prefixes and typical secret alphabets.
GAZETTEER = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at|nl|pl|br|cl|mx|ar|in|cn|jp)$",
    "ip": r"^(?!0|127\.|255\.|(?:22[4-9]|2[3-5][0-9])\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[4-7]|6(?:011|4[4-9]|5))",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])",
    "secret": r"[0-9][^0-9]|[^0-9][0-9]",
}
#: Words before a span that speak for its kind.
CONTEXT = {
    "email": r"(?i)mail|contact|write|correo|kontakt",
    "ip": r"(?i)\bip\b|host|server|address|login|from ",
    "card": r"(?i)card|visa|credit|payment|karte|tarjeta|carte",
    "phone": r"(?i)phone|tel|call|mobile|fax|anruf|llam",
    "secret": r"(?i)config|export|auth|login|header",
}
#: Signs around a span that it is part of something else.
PART = r"[A-Za-z0-9_]$"
#: Without one of these characters a text holds no candidate of any kind.
ANY_SIGN = r"[0-9@=:(\[]"
AROUND = 24
CHUNK = 256
LABELERS = ["strict", "listed", "context", "apart"]
ROUNDS = 8


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of ``start``, ``end``, ``value``.

    Positions are code points, the end exclusive. They add up the lengths of
    matches and of the pieces between them, in chunks, so that a text with very
    many matches takes time in proportion.
    """
    kind = "array<struct<start:bigint,end:bigint,value:string>>"

    def place(found: Column, gaps: Column) -> Column:
        def chunk(first: Column, start: Column) -> Column:
            parts = F.arrays_zip(F.slice(gaps, first + 1, CHUNK).alias("gap"), F.slice(found, first + 1, CHUNK).alias("value"))
            parts = F.filter(parts, lambda p: p["value"].isNotNull())
            zero = F.struct(start.alias("at"), F.array().cast(kind).alias("out"))

            def step(s: Column, p: Column) -> Column:
                begin = s["at"] + F.length(p["gap"])
                end = begin + F.length(p["value"])
                one = F.struct(begin.alias("start"), end.alias("end"), p["value"].alias("value"))
                return F.struct(end.alias("at"), F.concat(s["out"], F.array(one)).alias("out"))

            return F.aggregate(parts, zero, step, lambda s: s["out"])

        firsts = F.sequence(F.lit(0), F.size(found) - 1, F.lit(CHUNK))
        length = lambda first: F.length(F.array_join(F.slice(gaps, first + 1, CHUNK), "")) + F.length(
            F.array_join(F.slice(found, first + 1, CHUNK), "")
        )
        zero = F.array(F.lit(0).cast("long"))
        starts = F.aggregate(firsts, zero, lambda s, f: F.concat(s, F.array(F.element_at(s, -1) + length(f))))
        return let(starts, lambda s: F.flatten(F.transform(firsts, lambda first, k: chunk(first, F.get(s, k)))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(
        found,
        lambda f: F.when(F.size(f) == 0, F.array().cast(kind)).otherwise(let(F.split(text, pattern, -1), lambda g: place(f, g))),
    )


def luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    codes = F.reverse(F.split(digits, ""))
    value = lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int"))
    return F.aggregate(F.transform(codes, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """What a strict match must fulfil besides its pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.substring(F.lpad(F.ltrim(part, F.lit("0")), 3, "0"), 1, 3) <= "255"
        )
    if kind == "card":
        return F.length(digits).between(16, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string,strict:boolean>>"


def _found(text: Column, kind: str, strict: bool) -> Column:
    """Spans of one kind by its strict or its wide pattern."""
    pattern, sign = (STRICT, SIGNS) if strict else (WIDE, WIDE_SIGNS)
    valid = F.filter(matches(text, pattern[kind]), lambda m: _valid(kind, m["value"]) if strict else F.lit(True))
    spans = F.transform(valid, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
        F.lit(strict).alias("strict"),
    ))
    return F.when(text.rlike(sign[kind]), spans).otherwise(F.array().cast(SPANS))


def candidates(text: Column) -> Column:
    """All strict spans of a text, and the wide ones that touch none of them, by kind and start."""
    strict = F.concat(*[_found(text, kind, True) for kind in STRICT])
    wide = F.concat(*[_found(text, kind, False) for kind in WIDE])

    def both(base: Column) -> Column:
        free = lambda w: ~F.exists(base, lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"]))
        order = lambda x: F.array_position(F.array(*map(F.lit, KINDS)), x["kind"])
        rank = lambda x: F.struct(order(x).alias("rank"), x["start"].alias("start"), x.alias("span"))
        return F.transform(F.sort_array(F.transform(F.concat(base, F.filter(wide, free)), rank)), lambda x: x["span"])

    return F.when(text.rlike(ANY_SIGN), let(strict, both)).otherwise(F.array().cast(SPANS))


def _by_kind(span: Column, patterns: dict[str, str], text: Column) -> Column:
    return reduce(lambda other, kind: F.when(span["kind"] == kind, text.rlike(patterns[kind])).otherwise(other), KINDS, F.lit(False))


def _evidence(text: Column, span: Column) -> Column:
    """Votes of the labelers (1 yes, 0 nothing, -1 no) and the classifier's features."""
    first = F.greatest(span["start"] - AROUND, F.lit(0))
    before = F.substr(text, (first + 1).cast("int"), (span["start"] - first).cast("int"))
    after = F.substr(text, (span["end"] + 1).cast("int"), F.lit(1))
    edge = lambda c: F.when(c == "", "none").when(c.rlike("[0-9]"), "digit").when(c.rlike(r"\p{L}"), "letter").when(c.rlike(r"\s"), "space").otherwise("sign")
    last = F.right(before, F.lit(1))
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(span["value"], "[0-9]+", "0"), r"\p{L}+", "a"), r"[^0a]+", ".")
    yes = lambda test, otherwise: F.when(test, 1).otherwise(otherwise)
    return F.struct(
        F.when(span["strict"], 1).otherwise(0).alias("strict"),
        yes(_by_kind(span, GAZETTEER, span["value"]), -1).alias("listed"),
        yes(_by_kind(span, CONTEXT, before), 0).alias("context"),
        F.when(last.rlike(PART) | after.rlike(PART), -1).otherwise(1).alias("apart"),
        F.array(
            F.concat(F.lit("length "), F.least(F.length(span["value"]) / F.lit(4), F.lit(15)).cast("int").cast("string")),
            F.concat(F.lit("before "), edge(last)),
            F.concat(F.lit("after "), edge(after)),
            F.concat(F.lit("shape "), F.substring(shape, 1, 5)),
        ).alias("features"),
    )


def _table(weights: dict[str, float]) -> Column:
    """A bounded set of weights as one map literal."""
    pairs = [F.lit(x) for pair in weights.items() for x in pair]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")


def _logit(weights: dict[str, float]) -> Column:
    """Log-odds that a candidate is personal data, given its ``kind`` and votes."""
    table = _table(weights)
    names = [F.col("kind"), *[F.concat_ws(" ", F.col("kind"), F.lit(name), F.col(name).cast("string")) for name in LABELERS]]
    return reduce(Column.__add__, [F.coalesce(F.element_at(table, name), F.lit(0.0)) for name in names])


def labeler_weights(evidence: DataFrame) -> dict[str, float]:
    """What each vote adds to the log-odds, by expectation-maximisation.

    ``evidence`` counts candidates (``n``) by ``kind`` and votes. Starting from
    the mean of the votes, each round estimates how often a labeler votes so on
    true and on false candidates, and from that every candidate's probability.
    The driver only sees these sums, a few for each kind.
    """
    votes = {name: F.col(name) for name in LABELERS}
    chance = 1 / (1 + F.exp(-F.lit(1.5) * reduce(Column.__add__, votes.values())))
    weights = {}
    for _ in range(ROUNDS):
        each = evidence.withColumn("p", chance)
        sums = each.groupBy("kind").agg(
            F.sum(F.col("n") * F.col("p")).alias("true"), F.sum(F.col("n") * (1 - F.col("p"))).alias("false"),
            *[
                F.sum(F.when(votes[name] == v, F.col("n") * (F.col("p") if side else 1 - F.col("p"))).otherwise(0.0)).alias(f"{name} {v} {side}")
                for name in LABELERS for v in (-1, 0, 1) for side in (0, 1)
            ],
        ).collect()
        weights = {}
        for row in sums:
            weights[row["kind"]] = math.log((row["true"] + 1) / (row["false"] + 1))
            for name in LABELERS:
                for v in (-1, 0, 1):
                    yes, no = ((row[f"{name} {v} {side}"] + 1) / (row["true" if side else "false"] + 3) for side in (1, 0))
                    weights[f"{row['kind']} {name} {v}"] = math.log(yes / no)
        chance = 1 / (1 + F.exp(-_logit(weights)))
    return weights


def classifier_weights(evidence: DataFrame, weights: dict[str, float]) -> dict[str, float]:
    """Naive Bayes log-odds by kind and feature, trained on the labelers' probabilities."""
    chance = 1 / (1 + F.exp(-_logit(weights)))
    rows = evidence.select("kind", F.explode(F.array_append("features", F.lit("all"))).alias("feature"), "n", chance.alias("p"))
    sums = rows.groupBy("kind", "feature").agg(
        F.sum(F.col("n") * F.col("p")).alias("true"), F.sum(F.col("n") * (1 - F.col("p"))).alias("false")
    ).collect()
    total = {r["kind"]: r for r in sums if r["feature"] == "all"}
    odds = {}
    for r in sums:
        yes, no = r["true"] + 1, r["false"] + 1
        if r["feature"] != "all":
            yes, no = yes / (total[r["kind"]]["true"] + 20), no / (total[r["kind"]]["false"] + 20)
        odds[f"{r['kind']} {r['feature']}"] = math.log(yes / no)
    return odds


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``, an array of ``kind``, ``start``, ``end``, ``value``, ``strict``.

    Spans are ordered by kind (as in ``KINDS``) and start, in code points, the
    end exclusive. Strict spans do not overlap within a kind; a span that only
    the classifier accepts touches no strict one. Null and empty texts have no
    spans, repeated rows get equal ones. A column named ``personal_data`` is
    replaced, all others stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    seen = docs.select(text.alias("text")).select("text", candidates(F.col("text")).alias("spans"))
    seen = seen.select("text", F.explode("spans").alias("span"))
    evidence = stored(
        seen.select("span.kind", _evidence(F.col("text"), F.col("span")).alias("e")).select("kind", "e.*")
        .groupBy("kind", *LABELERS, "features").agg(F.count("*").alias("n")),
        "evidence",
    )
    odds = classifier_weights(evidence, labeler_weights(evidence))
    table = _table(odds)
    weight = lambda span, feature: F.coalesce(F.element_at(table, F.concat(span["kind"], F.lit(" "), feature)), F.lit(0.0))

    def accepted(span: Column) -> Column:
        features = F.array_append(_evidence(text, span)["features"], F.lit("all"))
        return span["strict"] | (F.aggregate(features, F.lit(0.0), lambda total, f: total + weight(span, f)) > 0)

    return docs.withColumn("personal_data", F.filter(candidates(text), accepted))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, like ``[EMAIL]``.

    Of overlapping spans the one that starts first names the whole stretch.
    """
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))

    def step(state: Column, s: Column) -> Column:
        between = F.substr(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        more = F.concat(state["out"], F.array(between, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], more).otherwise(state["out"]).alias("out")
        )

    end = lambda s: F.concat(F.array_join(s["out"], ""), F.substr(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, zero, step, end))
