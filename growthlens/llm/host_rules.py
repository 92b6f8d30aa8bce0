"""Quality rules that judge a page by its host as well as by itself, in DataFrame functions only.

Every document is measured and held against simple rules. How often a host's documents fail a rule
says much about the host, but little where it has few documents. So each host's rate is drawn
towards the rate that is usual among hosts: with a beta prior fitted to the rates of all hosts, one
bad page doesn't condemn a small host, while a large one is judged by its own pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.llm.tables import save

WORD = r"[^\\x20\\x09-\\x0D]+"  # as SQL text
SYMBOL = "[#*$%&|<>]"
WINDOW = 5
# Hosts are rejected from this rate of failing documents on.
HOST_LIMIT = 0.5
# The documents of one host are joined with its verdict in this many parts.
PARTS = 32

# Each rule is true where a document fails it.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "n_words > 0 AND word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}
BASE_RULES = ("few_words", "repeated_words")
# Good pages fail the other rules now and then, so those count against the host only.
OWN_RULES = (*BASE_RULES, "symbols")


def _bind(value: str, name: str, body: str) -> str:
    """SQL of `body` with `name` standing for `value`, which is computed once even if lambdas use it."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _repeated_words_sql() -> str:
    """Words inside runs of WINDOW words that occur more than once in `words`."""
    hashes = ", ".join(f"get(h, i + {k})" for k in range(WINDOW))
    # Sorted by hash, equal runs are neighbours; their places in order give the words they cover.
    placed = "array_sort(transform(runs, (x, i) -> struct(x AS x, i AS at)))"
    twice = "filter(s, (e, i) -> e.x = get(s, i - 1).x OR e.x = get(s, i + 1).x)"
    covered = (
        f"aggregate(array_sort(transform({_bind(placed, 's', twice)}, e -> e.at)), "
        f"struct(0L AS n, -{WINDOW} AS last), "
        f"(had, at) -> struct(had.n + least({WINDOW}, at - had.last) AS n, at AS last), had -> had.n)"
    )
    count = f"CASE WHEN size(array_distinct(runs)) < size(runs) THEN {covered} ELSE 0L END"
    runs = f"transform(sequence(0, size(h) - {WINDOW}), i -> xxhash64({hashes}))"
    per_text = f"CASE WHEN size(h) > {WINDOW} THEN {_bind(runs, 'runs', count)} ELSE 0L END"
    return _bind("transform(words, w -> xxhash64(w))", "h", per_text)


def measure(documents: DataFrame, host: str = "source") -> DataFrame:
    """(doc_id, host, and seven counts) of every document; a null text counts as an empty one.

    Words are runs of anything but space and 0x09-0x0D. `word_chars` are code points inside words,
    `n_lines` the lines with a word, `n_dup_lines` those equal to an earlier one, `n_repeat_words` the
    words in runs of five that the text has twice or more.
    """
    text = documents.select("doc_id", F.col(host).alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    split = text.withColumns(
        {
            "words": F.expr(f"regexp_extract_all(text, '{WORD}', 0)"),
            "lines": F.expr(f"filter(split(text, '\\n'), line -> line RLIKE '{WORD}')"),
        }
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count(text, '{SYMBOL}')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_words_sql(),
    }
    return split.select("doc_id", "host", *[F.expr(sql).cast("long").alias(name) for name, sql in counts.items()])


def _shrunk_rates(hosts: DataFrame) -> Column:
    """Each rule's rate at a host, drawn towards the mean by a beta prior fitted to all hosts.

    The prior's strength follows from how much more the rates differ than chance alone would make
    them. Where they don't, it weighs as much as all documents together.
    """
    n, k = F.sum("documents"), F.count("*")
    priors = []
    for rule in RULES:
        mean = F.sum(rule) / n
        chance = mean * (1 - mean)
        spread = F.sum(F.col(rule) * F.col(rule) / F.col("documents")) / n - mean * mean
        excess = F.greatest(spread - chance * k / n, chance / (n + 1))
        strength = F.coalesce(F.greatest(F.try_divide(chance, excess) - 1, F.lit(1.0)), F.lit(1.0))
        priors.append(F.struct(mean.alias("mean"), strength.alias("strength")).alias(rule))
    prior = hosts.agg(F.struct(*priors)).scalar()
    rates = [
        ((F.col(rule) + prior[rule]["mean"] * prior[rule]["strength"]) / (F.col("documents") + prior[rule]["strength"])).alias(rule)
        for rule in RULES
    ]
    return F.struct(*rates)


def judge_hosts(measured: DataFrame) -> DataFrame:
    """(host, documents, rates, rejected) of every host, from the counts of its documents.

    `rates` holds the shrunk rate of failing documents by rule; one rate of HOST_LIMIT or more rejects
    the host. Documents without a host are judged by themselves alone.
    """
    fails = [F.count_if(F.expr(sql)).alias(rule) for rule, sql in RULES.items()]
    hosts = measured.where(F.col("host").isNotNull()).groupBy("host").agg(F.count("*").alias("documents"), *fails)
    judged = hosts.select("host", "documents", _shrunk_rates(hosts).alias("rates"))
    worst = F.greatest(*[F.col("rates")[rule] for rule in RULES])
    return judged.withColumn("rejected", worst >= HOST_LIMIT)


def apply_host_rules(documents: DataFrame, host: str = "source") -> DataFrame:
    """Every document with its counts, `base_failed`, `host_rejected` and whether it is `kept`.

    A document is kept if it fails none of OWN_RULES and its host isn't rejected. Repeated rows are
    judged alike and counted each; an empty table gives an empty result. Other columns of the input,
    whatever their names, play no part.
    """
    measured = save(measure(documents, host), "host_rules")
    rejected = judge_hosts(measured).where("rejected").select(
        "host", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), F.lit(True).alias("host_rejected")
    )
    # A host may own a third of all documents: its rows are dealt over several tasks.
    dealt = measured.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    failed = lambda rules: F.expr(" OR ".join(f"({RULES[rule]})" for rule in rules))
    return dealt.join(rejected, ["host", "part"], "left").select(
        *measured.columns,
        failed(BASE_RULES).alias("base_failed"),
        F.coalesce("host_rejected", F.lit(False)).alias("host_rejected"),
        (~failed(OWN_RULES) & F.col("host_rejected").isNull()).alias("kept"),
    )
