"""Geolocate sites by matching their IPv4 addresses against registered IP ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_IPV4_ADDRESS = 2**32 - 1
_NUM_SALTS = 256


def get_site_addresses(host_ips: DataFrame) -> DataFrame:
    """Return the lowest ``ip`` for each ``site``, or null if no lookup succeeded."""
    return host_ips.groupBy("site").agg(F.min("ip").alias("ip"))


def geolocate_sites(
    sites: DataFrame, host_ips: DataFrame, ip_ranges: DataFrame
) -> DataFrame:
    """Return ``(site, country)`` for each site that has an IP address. ``sites`` must be distinct."""
    addresses = get_site_addresses(host_ips.filter("ip IS NOT NULL")).join(
        sites, "site"
    )
    return with_country(addresses, ip_ranges).drop("ip")


def with_country(df: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Add the ``country`` of the narrowest IP range that contains each row's ``ip``.

    Ties are broken by the lowest country code. If none of the narrowest ranges has a code, the country is
    null, even when a wider range has one. Rows are salted to avoid skew from addresses shared by many sites.

    A plain range join would compare every address with every range, so this uses a binned range join.
    Each range is exploded into the bins it overlaps (at most 257), with a bin size of 2^8, 2^16 or 2^24
    addresses depending on its width. Each address then probes one bin of each size.
    """
    binned_ranges = (
        ip_ranges.filter("ip_start <= ip_end")
        .distinct()
        .selectExpr(
            "ip_start",
            "ip_end",
            "nullif(country, '') AS code",
            "CAST(ip_end AS decimal(20)) - ip_start AS width",
        )
        .selectExpr(
            "*",
            "CASE WHEN width < 1 << 8 THEN 8 WHEN width < 1 << 24 THEN 16 ELSE 24 END AS bits",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_ip_bin_sql('ip_start')}, {_ip_bin_sql('ip_end')})) AS bin",
        )
    )
    salted = df.withColumn("salt", F.pmod(F.hash(*df.columns), F.lit(_NUM_SALTS)))
    countries = (
        salted.select("ip", "salt")
        .distinct()
        .selectExpr("*", "explode(array(8, 16, 24)) AS bits")
        .selectExpr("*", f"{_ip_bin_sql('ip')} AS bin")
        .join(binned_ranges, ["bits", "bin"])
        .filter("ip BETWEEN ip_start AND ip_end")
        .groupBy("ip", "salt")
        .agg(F.expr("min(struct(width, code IS NULL, code)).code AS country"))
    )
    return salted.join(countries, ["ip", "salt"], "left").select(*df.columns, "country")


def _ip_bin_sql(ip_col: str) -> str:
    """Build SQL for an address's bin index. Values outside the IPv4 range are clamped to the first or last bin."""
    return f"shiftright(least(greatest({ip_col}, 0), {_MAX_IPV4_ADDRESS}), bits)"
