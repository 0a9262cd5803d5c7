"""URL allow/block filtering by host and path rules, implemented as a sort-merge range join.

With its labels reversed (``org.example.``), a domain is a prefix of all its subdomains and so
covers a contiguous range of the sorted host keys. A first prefix join finds the rule domains that
match each URL. A second, on domain and path, finds the most specific rule under each of them. The
rules table can be any size, and the URLs of a single host can be spread across many tasks.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.llm.batches import sanitize_text
from pacewright.llm.ranges import prefix_join
from pacewright.operators.frames import aggregate

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    id_column: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return one row per page with its id, ``host``, ``path``, matched ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when the URL's path starts with the rule's path. The rule with the longest combined
    host and path wins, with ties going to the longer host and then to ``block``. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, includes any port,
    and has A-Z lower-cased. A null URL or one without ``://`` has an empty host and path. A rule
    with a null path covers its whole host; rules without a host or a valid verdict are ignored.
    URLs may be any length, duplicate pages are preserved, and other columns are ignored. Empty
    ``pages`` produces empty output, and empty ``rules`` gives every page the default verdict.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rules = _normalize_rules(rules)
    host = _lower_ascii(F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 2)
    page = F.struct(
        F.col(id_column).alias("id"), host.alias("host"), path.alias("path")
    )

    domain_matches = prefix_join(
        pages.select(_reverse_host(host).alias("key"), page.alias("probe")),
        rules.selectExpr("domain AS key", "domain AS rule").distinct(),
    ).selectExpr("probe.*", "posexplode_outer(rules) AS (depth, domain)")
    path_matches = prefix_join(
        domain_matches.selectExpr(
            "coalesce(concat(domain, '?', path), '') AS key",
            "struct(id, host, path, coalesce(depth, 0) = 0 AS is_first) AS probe",
        ),
        rules.selectExpr("concat(domain, '?', path) AS key", "rule"),
    )
    best_matches = aggregate(
        path_matches.selectExpr("probe.*", "array_max(rules) AS rule"),
        ["id", "host", "path"],
        "max(rule) AS best",
        "count_if(is_first) AS n_rows",
    )
    return best_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "n_rows"))
    ).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("best.name").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per ``domain`` and ``path``; the greatest ``rule`` struct takes precedence."""
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(*VERDICTS)
    ).select(
        _lower_ascii(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    rule = F.expr(
        "struct(length(host) + length(path) AS size, length(host) AS host_size, verdict,"
        " concat(host, path) AS name)"
    )
    unique_rules = aggregate(valid_rules, ["host", "path"], "max(verdict) AS verdict")
    return unique_rules.select(
        _reverse_host(F.col("host")).alias("domain"), "path", rule.alias("rule")
    )


def _reverse_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
