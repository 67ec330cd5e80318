"""Awards: their purchase-order keys, and changes of vendor between versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables

# Order keys of delivery orders under a contract, by the prefixes of contract and order
# number: (start, length) of the pieces of the contract number, then where the order's begins.
DELIVERY_KEYS = (
    ("HHSN", "HHSN", ((5, 7), (13, None)), 5),
    ("75", "75", ((4, 6), (12, None)), 4),
    ("HHSN", "75", ((5, 3), (10, 2), (14, None)), 4),
)
DELIVERY_TYPE = "225"
ORDER_TYPES = ("222", "225")
# Types whose contract number is the key as it stands.
PLAIN_TYPES = ("221", "223", "226", "227", "245", "248")
INVALID_NUMBERS = "Invalid contract or order number"

CURRENT, SUPERSEDED = "1", "5"
AWARD_DOCUMENT = "500"
VENDOR_REASONS = ("J", "V")

# Type of the vendor's address that counts for an award, by award type.
ADDRESS_TYPES = {"224": "123"}
OTHER_ADDRESS_TYPE = "114"


def order_key(award_type: Column, contract: Column, order: Column, has_parent: Column) -> Column:
    """The key under which the order system knows an award."""
    contract, order = F.trim(contract), F.trim(order)

    def short(number: Column) -> Column:
        return F.regexp_replace(number, "^HHSN", "")

    def piece(number: Column, start: int, length: int | None = None) -> Column:
        return F.substring(number, start, length or 1 << 20)

    delivery = F.lit(INVALID_NUMBERS)
    for of_contract, of_order, pieces, rest in reversed(DELIVERY_KEYS):
        fits = F.coalesce(contract.startswith(of_contract) & order.startswith(of_order), F.lit(False))
        delivery = F.when(fits, F.concat(*[piece(contract, *p) for p in pieces], piece(order, rest))).otherwise(delivery)
    return (F.when((award_type == DELIVERY_TYPE) & has_parent, delivery)
            .when(award_type.isin(*ORDER_TYPES) & ~has_parent, short(order))
            .when(~award_type.isin(*PLAIN_TYPES), short(contract)).otherwise(contract))


def normalize_award_keys(awards: DataFrame) -> DataFrame:
    """Add ``order_key`` to awards (award_type, contract_number, order_number, parent_key)."""
    return awards.withColumn("order_key", order_key(*[F.col(c) for c in ("award_type", "contract_number", "order_number")],
                                                    F.col("parent_key").isNotNull()))


def with_vendor_sites(versions: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add ``vendor_site`` to award versions: the code of the vendor's address of the type that the award needs.

    ``addresses`` has award_key, version, address_type and site.  Versions without such an
    address are left out; of several, the least code counts.
    """
    needed = F.lit(OTHER_ADDRESS_TYPE)
    for award_type, address_type in ADDRESS_TYPES.items():
        needed = F.when(F.col("award_type") == award_type, address_type).otherwise(needed)
    sites = addresses.groupBy("award_key", "version", "address_type").agg(F.min("site").alias("vendor_site"))
    return versions.withColumn("address_type", needed).join(sites, ["award_key", "version", "address_type"]).select(*versions.columns, "vendor_site")


def award_vendor_changes(versions: DataFrame, users: DataFrame) -> DataFrame:
    """Current award versions that changed the vendor, beside the latest superseded version.

    ``versions`` has award_key, version, status, document_type, reason, award_type,
    contract_number, order_number, parent_key, vendor_number, vendor_site, officer_id and
    buyer_id; ``users`` has user_id, name, email and action.  Officer or buyer must be allowed
    to act on awards.  Versions are aggregated per award, so that a long history costs no
    wide task.
    """
    own = versions.filter((F.col("document_type") == AWARD_DOCUMENT) & F.col("parent_key").isNull())
    vendor = F.struct(F.col("vendor_number").alias("number"), F.col("vendor_site").alias("site"))
    number = ["award_key", "contract_number", "order_number"]
    before = own.filter(F.col("status") == SUPERSEDED).groupBy(*[F.col(c).alias(f"_{c}") for c in number]).agg(
        F.max_by(vendor, "version").alias("_from"), F.max("version").alias("from_version"))
    latest = versions.groupBy(F.col("award_key").alias("_award")).agg(F.max("version").alias("_latest"))
    now = own.filter((F.col("status") == CURRENT) & F.col("reason").isin(*VENDOR_REASONS)).join(
        latest, (F.col("award_key") == F.col("_award")) & (F.col("version") == F.col("_latest")), "left_semi")
    pairs = normalize_award_keys(now).join(before, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in number])
    for role in ("officer", "buyer"):
        contact = users.dropDuplicates(["user_id"]).select(F.col("user_id").alias(f"_{role}"), F.col("name").alias(f"{role}_name"),
                                                           F.col("email").alias(f"{role}_email"), F.col("action").alias(f"_{role}_action"))
        pairs = pairs.join(contact, F.col(f"{role}_id") == F.col(f"_{role}"), "left")
    return pairs.filter(F.concat_ws("", "_officer_action", "_buyer_action").contains("A")).select(
        *number, "order_key", "version", "from_version", F.col("_from.number").alias("from_vendor"), F.col("_from.site").alias("from_site"),
        F.col("vendor_number").alias("to_vendor"), F.col("vendor_site").alias("to_site"), "reason",
        "officer_name", "officer_email", "buyer_name", "buyer_email")


def normalize_award_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """The order key of every award version."""
    awards = tables.load(spark, root, tables.AWARD_HEADERS).withColumnRenamed("parent_doc_key", "parent_key")
    return normalize_award_keys(awards).select("award_version_id", "order_key")


NORMALIZE_AWARD_KEYS_SQL = """
with a as (
  select award_version_id, award_type as t, trim(contract_number) as c, trim(order_number) as o, parent_doc_key is not null as parent from award_headers),
s as (select *, case when c like 'HHSN%' then substr(c, 5) else c end as c_short, case when o like 'HHSN%' then substr(o, 5) else o end as o_short from a)
select award_version_id,
  case when t = '225' and parent and c like 'HHSN%' and o like 'HHSN%' then substr(c, 5, 7) || substr(c, 13) || substr(o, 5)
       when t = '225' and parent and c like '75%' and o like '75%' then substr(c, 4, 6) || substr(c, 12) || substr(o, 4)
       when t = '225' and parent and c like 'HHSN%' and o like '75%' then substr(c, 5, 3) || substr(c, 10, 2) || substr(c, 14) || substr(o, 4)
       when t = '225' and parent then 'Invalid contract or order number'
       when t in ('222', '225') and not parent then o_short
       when t not in ('221', '223', '226', '227', '245', '248') then c_short
       else c end as order_key
from s
"""
