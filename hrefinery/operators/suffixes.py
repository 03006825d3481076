"""Splitting hosts at their public suffix.

In ``www.Kola.co.uk`` the *suffix* is ``co.uk``, the *label* (also called the domain) is ``Kola`` and the
*site* is ``kola.co.uk``.
"""

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrefinery.functions import urls

# About ten times the size of the Public Suffix List.
MAX_RULES = 100_000

# Each part of a host, given the number of names in its suffix.
_SUFFIX_SQL = "substring_index(_host, '.', -_suffix_size)"
_URL_PART_EXPRS = {
    "host": "_host",
    "suffix": _SUFFIX_SQL,
    "label": "if(_suffix_size = 0, _registered, substring_index(_registered, '.', 1))",
    "site": "if(left(_registered, 1) IN ('', '.'), NULL, lower(_registered))",
}
_REGISTERED_DOMAIN_SQL = f"""CASE
    WHEN _suffix_size = 0 AND _host RLIKE r'{urls.IPV4}' THEN _host
    WHEN {_SUFFIX_SQL} = _host THEN ''
    ELSE substring_index(_host, '.', -_suffix_size - 1) END"""


class SuffixList:
    """The ``icann`` rules of a table ``(suffix_rule, list_section)``, ready to be applied to URLs.

    The longest matching rule wins, ``*`` matches any one name, and a ``!`` rule overrides all others and
    stands for itself without its first name.

    The rules travel in the plan as a few hash sets, one per shape such as ``n.n`` or ``*.n.n``. Splitting
    a host takes one probe per shape, with no join and no shuffle.
    """

    def __init__(self, rules: DataFrame):
        public = (
            rules.filter("list_section = 'icann'")
            .select("suffix_rule")
            .limit(MAX_RULES + 1)
            .toArrow()
        )
        if public.num_rows > MAX_RULES:
            raise ValueError(f"a suffix list may have at most {MAX_RULES} rules")
        texts = {rule.lower() for rule in public["suffix_rule"].to_pylist()}
        self._may_be_long = F.expr(_may_be_long(texts))
        self._suffix_size = F.expr(_suffix_size(texts))

    def split(self, rows: DataFrame, url: str, **parts: str) -> DataFrame:
        """Add parts of the URL in a column, as in ``split(links, "target_url", site="target_site")``.

        The parts are ``host``, ``suffix`` and ``label`` in the URL's own case, and ``site`` in lower case.
        A host without a suffix has its last name, or its whole IPv4 address, as label. A host that is
        nothing but a suffix has the label ``''`` and a null site.
        """
        fields = ", ".join(
            f"{_URL_PART_EXPRS[part]} AS `{name}`" for part, name in parts.items()
        )
        steps = {
            "_host": urls.extract_host(url),
            "_lower": F.lower("_host"),
            "_last_two": F.substring_index("_lower", ".", -2),
            "_may_be_long": self._may_be_long,
            "_suffix_size": self._suffix_size,
            "_registered": F.expr(_REGISTERED_DOMAIN_SQL),
        }
        for name, step in steps.items():
            rows = rows.withColumn(name, step)
        # As plain columns, the parts would be worked out again inside every filter that uses them.
        return rows.selectExpr("*", f"inline(array(struct({fields})))").drop(*steps)

    def links_per_site(
        self, links: DataFrame, url: str, *keys: Column | str
    ) -> DataFrame:
        """The number of ``links`` per ``site`` of a URL column and any other keys. The site may be null.

        Links are first counted per host, so that only the distinct hosts have to be split.
        """
        hosts = links.groupBy(*keys, urls.extract_raw_host(url).alias("host")).count()
        sites = self.split(hosts, "host", site="site")
        return sites.groupBy(*hosts.columns[: len(keys)], "site").agg(
            F.sum("count").alias("links")
        )

    def sites(self, links: DataFrame, url: str) -> DataFrame:
        """The distinct non-null ``site`` values of a URL column."""
        return self.links_per_site(links, url).select("site").dropna()


def _may_be_long(rules: Iterable[str]) -> str:
    """SQL for whether a rule of three or more names ends like the host. Most hosts can skip all of those."""
    endings = {".".join(rule.split(".")[-2:]) for rule in rules if rule.count(".") > 1}
    if not endings or any("*" in ending for ending in endings):
        return "true"
    return f"_last_two IN {_to_sql_in_list(endings)}"


def _suffix_size(rules: Iterable[str]) -> str:
    """SQL for the number of names in the suffix of the lower-case host, trying the strongest shapes first."""
    by_shape = defaultdict(set)
    for rule in rules:
        names = rule.removeprefix("!").split(".")
        by_shape[
            rule.startswith("!"), len(names), tuple(name == "*" for name in names)
        ].add(".".join(names))
    cases = []
    for (is_exception, size, wildcards), endings in sorted(
        by_shape.items(), reverse=True
    ):
        guard = "_may_be_long AND " if size > 2 else ""
        cases.append(
            f"WHEN {guard}{_candidate_rule_sql(wildcards)} IN {_to_sql_in_list(endings)} THEN {size - is_exception}"
        )
    return f"CASE {' '.join(cases)} ELSE 0 END" if cases else "0"


def _candidate_rule_sql(wildcards: tuple[bool, ...]) -> str:
    """SQL for the host's last names with ``*`` in the marked places: the one rule of a shape that could match."""
    if not any(wildcards):
        return _last_labels_sql(len(wildcards))
    first = "'*'" if wildcards[0] else f"split_part(_lower, '.', -{len(wildcards)})"
    if len(wildcards) == 1:
        return first
    has_first = f"{_last_labels_sql(len(wildcards) - 1)} != _lower"
    return f"if({has_first}, concat({first}, '.', {_candidate_rule_sql(wildcards[1:])}), NULL)"


def _last_labels_sql(count: int) -> str:
    return "_last_two" if count == 2 else f"substring_index(_lower, '.', -{count})"


def _to_sql_in_list(texts: Iterable[str]) -> str:
    escaped = (
        re.sub(r"[^\w.*-]", lambda match: f"\\U{ord(match[0]):08X}", text)
        for text in sorted(texts)
    )
    return "('" + "', '".join(escaped) + "')"
