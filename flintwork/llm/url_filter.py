"""Host and path allowlists and blocklists of any size, using sort-based prefix matching. No Python runs on executors.

Reversing a host's labels turns each parent domain into a prefix: ``www.example.com`` becomes
``com.example.www.``. The first pass finds the rule hosts that match each URL's host or a parent domain. For each
matched host, the second pass finds the rule paths that are a prefix of the URL's path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    substring_index,
    when,
)

from flintwork.llm.columns import ascii_lower, sanitize_text
from flintwork.llm.prefix_sweep import with_active_prefixes
from flintwork.operators.skew import repeat_rows
from flintwork.session import get_shuffle_partitions
from flintwork.storage import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Using several domain groups per shuffle partition balances the partitions, so only large domains need splitting.
GROUPS_PER_PARTITION = 8


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = False
) -> DataFrame:
    """Apply the rules to each page's ``url`` and return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host follows the first ``://``, with A-Z lowercased; ``bare_hosts`` also strips the user info, port and
    trailing dot. The path excludes the query and fragment. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` (null matches any path) and ``verdict``. Rules with no host, or a verdict other
    than allow or block, are ignored. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest rule takes precedence, with ties broken by longer host, then block over allow. If no
    rule matches, ``rule`` is null and the verdict is ``default``.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict is {ALLOW} or {BLOCK}")
    rules = _deduplicate_rules(rules)
    host, path = (
        regexp_extract(sanitize_text("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    if bare_hosts:
        host = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", "")
    urls = pages.select(
        struct("page_id", ascii_lower(host).alias("host"), path.alias("path")).alias(
            "row"
        )
    )

    host_matches = materialize(_match_rule_hosts(urls, rules))
    candidates = host_matches.select(
        "row", posexplode_outer("stack").alias("turn", "group")
    ).select(
        "group",
        col("row.path").alias("key"),
        col("row").withField("first_try", coalesce("turn", lit(0)) == 0).alias("row"),
    )
    rule_name = concat("host", "path")
    ranked_rule = struct(
        length(rule_name), length("host"), rule_name.alias("rule"), "verdict"
    )
    rule_paths = rules.select(
        col("host").alias("group"), col("path").alias("key"), ranked_rule.alias("value")
    )
    best_matches = (
        with_active_prefixes(candidates, rule_paths)
        .groupBy("row.page_id", "row.host", "row.path")
        .agg(
            F.max(array_max("stack")).alias("winner"),
            count_if("row.first_try").alias("copies"),
        )
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return repeat_rows(
        best_matches.select(
            "page_id", "host", "path", "winner.rule", verdict, "copies"
        ),
        "copies",
    )


def reverse_host(host: Column) -> Column:
    """Reverse the order of a host's labels and append a trailing dot."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    cleaned_rules = rules.select(
        ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    valid_rules = cleaned_rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    )
    return valid_rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))


def _match_rule_hosts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the rule hosts that match each URL's host or one of its parent domains.

    Hosts are grouped by their last two labels, which they share with every parent except the top-level domain.
    Top-level domains in the rules are therefore replicated to every group.
    """
    n_groups = GROUPS_PER_PARTITION * get_shuffle_partitions(urls.sparkSession)

    def get_group_id(host: Column) -> Column:
        return pmod(F.hash(substring_index(host, ".", -2)), lit(n_groups))

    rule_host = col("host")
    url_host = col("row.host")
    group_ids = when(rule_host.contains("."), array(get_group_id(rule_host))).otherwise(
        sequence(lit(0), lit(n_groups - 1))
    )
    hosts = rules.select("host").distinct()
    return with_active_prefixes(
        urls.select(
            get_group_id(url_host).alias("group"),
            reverse_host(url_host).alias("key"),
            "row",
        ),
        hosts.select(
            explode(group_ids).alias("group"),
            reverse_host(rule_host).alias("key"),
            rule_host.alias("value"),
        ),
    )
