"""Quality rules whose cutoffs come with a guarantee.

A rule rejects documents where some statistic exceeds a cutoff. Documents
labelled as good show how often a cutoff would reject good text. For each
stratum and rule, cutoffs are tested from the most lenient to the strictest:
an exact binomial test must show that at most ``risk`` of the good documents
is lost, and testing stops at the first cutoff that fails. Within such a fixed
order no correction is needed; across strata and rules the error level is
divided by their number (Bonferroni). Of the cutoffs that pass, the one that
tells labelled bad from good documents best is used. Where the labels prove
nothing, the rule rejects nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import let, stored

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

#: Cutoffs by statistic, lenient to strict; fixed before any label is seen.
CUTOFFS = {
    "symbol_share": [0.3, 0.25, 0.2, 0.15, 0.1, 0.05, 0.02],
    "upper_share": [0.6, 0.5, 0.4, 0.3, 0.2, 0.1],
    "dup_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4],
}
#: Terms added of a binomial tail; the rest is smaller than double precision can show.
TAIL = 20_000


def repeated_words(words: Column) -> Column:
    """Words covered by 3-word windows that occur twice or more in ``words``."""

    def positions(ordered: Column) -> Column:
        """Places of the windows whose neighbour in hash order is equal, ascending."""
        same = F.filter(
            ordered,
            lambda x, i: ((i > 0) & (F.get(ordered, i - 1)["h"] == x["h"])) | (F.get(ordered, i + 1)["h"] == x["h"]),
        )
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
        step = lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(F.lit(3), p - s["last"])).alias("n"))
        return F.aggregate(places, start, step, lambda s: s["n"])

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(let(ordered, positions), covered)
        )

    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    return F.when(
        F.size(words) >= 3, let(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window), count)
    ).otherwise(F.lit(0).cast("long"))


def with_rule_statistics(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with the counts that rules look at; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    count = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumns({
        "__chars": F.length(text),
        "n_symbols": count(SYMBOLS),
        "n_upper": count(r"\p{Lu}+"),
        "__lines": let(lines, lambda x: F.array(F.size(x), F.size(x) - F.size(F.array_distinct(x)))),
    })
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counted.withColumns({"__all_lines": F.col("__lines")[0], "n_dup_lines": F.col("__lines")[1].cast("long")}).withColumns({
        "symbol_share": share("n_symbols", "__chars"),
        "upper_share": share("n_upper", "__chars"),
        "dup_line_share": share("n_dup_lines", "__all_lines"),
    }).drop("__lines", "__all_lines", "__chars")


def _log_factorial(n: Column) -> Column:
    """log(n!) by Stirling's series at n + 10, right to about ten digits."""
    x = n + F.lit(11.0)
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    shift = F.aggregate(F.sequence(F.lit(1), F.lit(10)), F.lit(0.0), lambda total, k: total + F.log(n + k))
    return series - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial with ``n`` trials, for k below its mean n p."""
    k, n = k.cast("double"), n.cast("double")
    top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log1p(F.lit(-p))
    steps = F.sequence(F.lit(0), F.least(k, F.lit(float(TAIL))).cast("int"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"))
    ratio = lambda j: (k - j) * (1 - p) / ((n - k + j + 1) * p)
    step = lambda s, j: F.struct((s["term"] * ratio(j)).alias("term"), (s["sum"] + s["term"]).alias("sum"))
    return F.exp(top) * F.aggregate(steps, start, step, lambda s: s["sum"])


def certified_cutoffs(labelled: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """The cutoff to use, by ``stratum`` and ``rule``.

    ``labelled`` has ``stratum``, ``good`` (boolean) and the statistics. With
    probability 1 - ``error``, all rules together reject at most ``risk`` of
    the good documents of every stratum. A stratum without such a cutoff for a
    rule has no row for it.
    """
    each = risk / len(CUTOFFS)
    tests = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(k).alias("k"), F.lit(cut).alias("cutoff"), (F.col(rule) > cut).alias("rejected"))
        for rule, cuts in CUTOFFS.items() for k, cut in enumerate(cuts)
    ])
    counts = (
        labelled.select("stratum", "good", F.explode(tests).alias("t")).select("stratum", "good", "t.*")
        .groupBy("stratum", "rule", "k", "cutoff").agg(
            F.count_if("good").alias("n_good"),
            F.count_if(F.col("good") & F.col("rejected")).alias("lost"),
            F.count_if(~F.col("good")).alias("n_bad"),
            F.count_if(~F.col("good") & F.col("rejected")).alias("caught"),
        )
    )
    counts = stored(counts, "cutoff-counts")
    level = error / len(CUTOFFS) / max(1, counts.select("stratum").distinct().count())
    tested = counts.withColumn(
        "passed", (F.col("lost") < each * F.col("n_good")) & (binomial_tail(F.col("lost"), F.col("n_good"), each) <= level)
    )
    gain = F.coalesce(F.try_divide("caught", "n_bad"), F.lit(0.0)) - F.coalesce(F.try_divide("lost", "n_good"), F.lit(0.0))
    row = F.struct("k", "cutoff", "passed", gain.alias("gain"))
    ordered = tested.groupBy("stratum", "rule").agg(F.sort_array(F.collect_list(row)).alias("tests"))
    valid = F.filter("tests", lambda t: ~F.exists("tests", lambda u: (u["k"] <= t["k"]) & ~u["passed"]))
    best = F.array_max(F.transform(valid, lambda t: F.struct(t["gain"].alias("gain"), (-t["k"]).alias("k"), t["cutoff"].alias("cutoff"))))
    return ordered.select("stratum", "rule", best.alias("best")).filter("best.gain > 0").select("stratum", "rule", "best.cutoff")


def judged(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    risk: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """``docs`` with the rule statistics and the verdict ``kept``.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_upper``,
    ``n_dup_lines``, ``n_repeat_words``, ``symbol_share``, ``upper_share``,
    ``dup_line_share``, ``base_failed`` (under 50 words, or over half of them
    in repeated 3-word windows) and ``kept``; columns of these names are
    replaced, others stay, unless they begin with two underscores. ``labels`` has ``id_col`` and ``quality``, 1 for good
    and 0 for bad; null labels and ids are not used.

    A null text counts as empty and fails. Null strata form one stratum of
    their own; a stratum without labels is judged by the base rules alone.
    Repeated rows get equal verdicts.
    """
    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit(""))
    known = labels.filter("quality IS NOT NULL").select(F.col(id_col).alias("label_id"), (F.col("quality") == 1).alias("good"))
    statistics = with_rule_statistics(docs.select(id_col, text_col, stratum.alias("stratum")), text_col)
    labelled = statistics.select(F.col(id_col).alias("label_id"), "stratum", *CUTOFFS).join(known, "label_id")
    chosen = stored(certified_cutoffs(labelled, risk, error), "cutoffs")
    by_stratum = chosen.groupBy("stratum").pivot("rule", list(CUTOFFS)).agg(F.first("cutoff")).select(
        F.col("stratum").alias("__stratum"), *[F.col(rule).alias(f"__{rule}") for rule in CUTOFFS]
    )
    words = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), WHITE), "")
    counts = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("words"),
        F.length(F.array_join(w, "")).cast("long").alias("chars"),
        repeated_words(w).alias("repeated"),
    ))
    counted = with_rule_statistics(docs, text_col).withColumn("__words", counts).withColumns({
        "n_words": F.col("__words.words"), "word_chars": F.col("__words.chars"),
        "n_repeat_words": F.col("__words.repeated"),
    }).drop("__words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    over = [F.coalesce(F.col(rule) > F.col(f"__{rule}"), F.lit(False)) for rule in CUTOFFS]
    rejected = over[0] | over[1] | over[2]
    return (
        counted.join(F.broadcast(by_stratum) if chosen.count() <= 100_000 else by_stratum, stratum == F.col("__stratum"), "left")
        .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~rejected)
        .drop(*by_stratum.columns)
    )
