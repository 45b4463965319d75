"""Customer identity: lookups, matching, verification and order-customer resolution.

Every lookup reduces ``customers`` to one row per match key *before* joining
the requests (best match per name key, per (name key, email), member counts per
name key), so a common name never multiplies the request side; only
``member_candidates``, whose output is every matching pair, joins row to row.

Blank means NULL or ''.  Blank names and blank contacts never match anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import blank_to_null, is_blank, name_key
from tillroll.operators.components import connected_components
from tillroll.operators.numbering import (
    dense_ids,
    ensure_checkpoint_dir,
    last_before,
    last_id,
    rank_within,
)
from tillroll.sources.requests import distinct_requests
from tillroll.sources.tables import Tables


def _match_key(c: str | Column) -> Column:
    """Name key, NULL for blank names so that blanks never join."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_blank(col), F.lit(None).cast("string")).otherwise(name_key(col))


def _members(t: Tables) -> DataFrame:
    """Customers whose customer_type is exactly 'member'."""
    return t.customers.where(F.col("customer_type") == F.lit("member"))


def _lookups(t: Tables) -> DataFrame:
    return distinct_requests(t.identity_checks)


def _best_by(customers: DataFrame, keys: list[str]) -> DataFrame:
    """Best customer per key: members first, then the highest id."""
    is_member = F.coalesce(F.col("customer_type") == F.lit("member"), F.lit(False))
    rank = F.struct(is_member.alias("m"), F.col("customer_id"))
    return customers.groupBy(*keys).agg(F.max_by("customer_id", rank).alias("best_id"))


def member_by_email(t: Tables) -> DataFrame:
    """For each lookup email, the lowest-id customer with exactly that email and a member row."""
    reqs = _lookups(t).where(~is_blank("email")).select("request_id", "email")
    with_member = t.customers.join(
        t.members.select("customer_id", "password_hash", "date_of_birth", "registration_date"),
        "customer_id",
    )
    best = with_member.groupBy("email").agg(
        F.min_by(
            F.struct(
                "customer_id",
                "name",
                "customer_type",
                "password_hash",
                "date_of_birth",
                "registration_date",
            ),
            F.col("customer_id"),
        ).alias("m")
    )
    return reqs.join(best, "email").select("request_id", "m.*")


def member_by_id(t: Tables, ids: list[int] | DataFrame | None = None) -> DataFrame:
    """Member-type customers with birth and registration dates; no hash."""
    members = _members(t)
    if ids is not None:
        if isinstance(ids, DataFrame):
            members = members.join(
                ids.select(F.col(ids.columns[0]).cast("bigint").alias("customer_id")),
                "customer_id",
                "left_semi",
            )
        else:
            members = members.where(F.col("customer_id").isin([int(i) for i in ids]))
    dates = t.members.select("customer_id", "date_of_birth", "registration_date")
    return members.join(dates, "customer_id", "left").select(
        "customer_id",
        "name",
        "phone",
        "email",
        "address",
        "customer_type",
        "date_of_birth",
        "registration_date",
    )


def member_candidates(t: Tables) -> DataFrame:
    """Every member whose name key equals the lookup's, position 1 for the highest id."""
    reqs = _lookups(t).select("request_id", _match_key("name").alias("_k")).where(
        F.col("_k").isNotNull()
    )
    members = _members(t).select(
        "customer_id", "name", "phone", "email", name_key("name").alias("_k")
    )
    ranked = rank_within(members, ["_k"], "customer_id", "position", descending=True)
    return reqs.join(ranked, "_k").select(
        "request_id",
        "customer_id",
        "name",
        "phone",
        "email",
        F.col("position").cast("int").alias("position"),
    )


def match_customer(t: Tables) -> DataFrame:
    """Best existing customer by name key and, when given, exact email."""
    reqs = _lookups(t).select(
        "request_id",
        _match_key("name").alias("_k"),
        blank_to_null("email").alias("_email"),
    ).where(F.col("_k").isNotNull())
    cust = t.customers.select(
        "customer_id", "customer_type", "email", name_key("name").alias("_k")
    )
    by_name = _best_by(cust, ["_k"]).withColumnRenamed("best_id", "_by_name")
    by_email = (
        _best_by(cust.where(~is_blank("email")), ["_k", "email"])
        .withColumnRenamed("best_id", "_by_email")
        .withColumnRenamed("email", "_email")
    )
    joined = reqs.join(by_name, "_k", "left").join(by_email, ["_k", "_email"], "left")
    has_email = F.col("_email").isNotNull()
    return joined.select(
        "request_id",
        F.when(has_email, F.col("_by_email")).otherwise(F.col("_by_name")).alias("customer_id"),
        F.when(has_email, F.lit("name_email")).otherwise(F.lit("name")).alias("matched_by"),
    )


def _verify(t: Tables, reqs: DataFrame) -> DataFrame:
    """request_id, customer_id and matched_on for requests with _k, _email, _phone."""
    members = _members(t).select(
        "customer_id", "email", "phone", name_key("name").alias("_k")
    )
    by_email = (
        members.where(~is_blank("email"))
        .groupBy("_k", F.col("email").alias("_email"))
        .agg(F.min("customer_id").alias("_by_email"))
    )
    by_phone = (
        members.where(~is_blank("phone"))
        .groupBy("_k", F.col("phone").alias("_phone"))
        .agg(F.min("customer_id").alias("_by_phone"))
    )
    joined = reqs.join(by_email, ["_k", "_email"], "left").join(by_phone, ["_k", "_phone"], "left")
    has_email = F.col("_email").isNotNull()
    has_phone = F.col("_phone").isNotNull()
    return joined.select(
        "*",
        F.when(has_email, F.col("_by_email"))
        .when(has_phone, F.col("_by_phone"))
        .alias("_verified"),
        F.when(has_email, F.lit("email")).when(has_phone, F.lit("phone")).alias("matched_on"),
    )


def _check_keys(t: Tables) -> DataFrame:
    return _lookups(t).select(
        "request_id",
        _match_key("name").alias("_k"),
        blank_to_null("email").alias("_email"),
        blank_to_null("phone").alias("_phone"),
    )


def verify_identity(t: Tables) -> DataFrame:
    """The member with the lookup's name and email, or name and phone without email."""
    return _verify(t, _check_keys(t)).select(
        "request_id", F.col("_verified").alias("customer_id"), "matched_on"
    )


def verification_status(t: Tables) -> DataFrame:
    """name_required, not_found, verified, mismatch or requires_verification."""
    counts = (
        _members(t)
        .groupBy(name_key("name").alias("_k"))
        .agg(F.count(F.lit(1)).alias("_members"))
    )
    checked = _verify(t, _check_keys(t).join(counts, "_k", "left"))
    n = F.coalesce(F.col("_members"), F.lit(0).cast("bigint"))
    contact = F.col("_email").isNotNull() | F.col("_phone").isNotNull()
    status = (
        F.when(F.col("_k").isNull(), F.lit("name_required"))
        .when(n == 0, F.lit("not_found"))
        .when(contact & F.col("_verified").isNotNull(), F.lit("verified"))
        .when(contact, F.lit("mismatch"))
        .otherwise(F.lit("requires_verification"))
    )
    return checked.select(
        "request_id",
        status.alias("status"),
        F.when(status == F.lit("verified"), F.col("_verified")).alias("customer_id"),
        F.when(F.col("_k").isNotNull(), n).alias("candidate_count"),
    )


def resolve_order_customer(
    t: Tables, orders: DataFrame, last_customer: int | None = None, materialized: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Decide the customer of each order request as if handled one by one in id order.

    ``orders`` holds parsed, well-formed requests with non-empty items (one per
    request_id); pass ``materialized`` when it is already checkpointed, so it is
    not stored a second time.  Returns (resolution, new_customers): resolution has
    request_id, customer_id and match_rule ('given', 'matched', 'created',
    'name_required' or 'verification_required'); new_customers are the rows to append
    to customers.  ``last_customer`` is the last customer id given out, where known;
    otherwise the customers are scanned for it.

    No loop is needed because requests only ever create 'regular' customers:
    member checks see existing customers only, an emailed request can only match
    customers created by earlier emailed requests with the same (name, email),
    and a phone-only request matches by name alone, where any earlier creation
    with that name (an as-of lookup by request_id) outranks existing regulars.
    """
    # Only customers with a name of this batch can match.
    named_here = orders.where("customer_id is null").select(name_key("customer_name").alias("_k")).distinct()
    cust = t.customers.select(
        "customer_id", "customer_type", "email", name_key("name").alias("_k")
    ).join(named_here, "_k", "left_semi")
    best_name = _best_by(cust, ["_k"]).withColumnRenamed("best_id", "_name_best")
    member_name = (
        cust.where(F.col("customer_type") == F.lit("member"))
        .groupBy("_k")
        .agg(F.max("customer_id").alias("_name_member"))
    )
    best_email = (
        _best_by(cust.where(~is_blank("email")), ["_k", "email"])
        .withColumnRenamed("best_id", "_email_best")
        .withColumnRenamed("email", "_email")
    )

    req = orders.select(
        "request_id",
        "customer_id",
        "customer_name",
        "customer_phone",
        "customer_email",
        "customer_address",
        "force_regular",
        name_key("customer_name").alias("_k"),
        blank_to_null("customer_email").alias("_email"),
        blank_to_null("customer_phone").alias("_phone"),
    )
    given = F.col("customer_id").isNotNull()
    case = (
        F.when(given, F.lit("given"))
        .when(F.col("_k").isNull(), F.lit("nameless"))
        .when(F.col("_email").isNotNull(), F.lit("email"))
        .when(F.col("_phone").isNotNull(), F.lit("phone"))
        .otherwise(F.lit("none"))
    )
    # The requests feed several lookups and summaries of themselves; they are
    # decoded once and kept, and the lineage is cut again after each stage so
    # the plan stays linear instead of doubling with every self-join.
    ensure_checkpoint_dir(req.sparkSession)
    base = req.withColumn("_case", case)
    if not materialized:
        base = base.checkpoint(eager=True)
    req = (
        base.join(best_name, "_k", "left")
        .join(member_name, "_k", "left")
        .join(best_email, ["_k", "_email"], "left")
    )

    # First emailed request per (name, email) and first id-less request per name.
    firsts_email = (
        base.where((F.col("_case") == "email") & F.col("_k").isNotNull())
        .groupBy("_k", "_email")
        .agg(F.min("request_id").alias("_first_email"))
    )
    firsts_name = (
        base.where((F.col("_case") != "given") & F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.min("request_id").alias("_first_name"))
    )
    req = req.join(firsts_email, ["_k", "_email"], "left").join(firsts_name, "_k", "left")

    rid = F.col("request_id")
    creates = (
        F.when(
            F.col("_case") == "email",
            F.col("_email_best").isNull() & (rid == F.col("_first_email")),
        )
        .when(
            F.col("_case") == "phone",
            F.col("_name_best").isNull() & (rid == F.col("_first_name")),
        )
        .when(
            F.col("_case") == "none",
            ~(~F.coalesce(F.col("force_regular"), F.lit(False))
              & F.col("_name_member").isNotNull()),
        )
        .otherwise(F.lit(False))
    )
    req = req.withColumn("_creates", creates).checkpoint(eager=True)

    base = last_id(t.customers, "customer_id", known=last_customer)
    created = dense_ids(
        req.where("_creates").select("request_id").crossJoin(F.broadcast(base)),
        "request_id",
        F.col("_base"),
        "_new_id",
    ).drop("_base")
    req = req.join(created, "request_id", "left").checkpoint(eager=True)

    # The id created by the first emailed request of each (name, email).
    email_creator = (
        req.where((F.col("_case") == "email") & F.col("_new_id").isNotNull())
        .select("_k", "_email", F.col("_new_id").alias("_email_created"))
    )
    req = req.join(email_creator, ["_k", "_email"], "left")

    # For phone-only requests: the latest customer created earlier under that name.
    named = req.where(F.col("_k").isNotNull()).select(
        "request_id", "_k", F.col("_new_id").alias("_made")
    )
    earlier = last_before(named, ["_k"], "request_id", "_made", "_earlier").select(
        "request_id", "_earlier"
    )
    req = req.join(earlier, "request_id", "left")

    new = F.col("_new_id").isNotNull()
    phone_match = F.coalesce(F.col("_name_member"), F.col("_earlier"), F.col("_name_best"))
    email_match = F.coalesce(F.col("_email_best"), F.col("_email_created"))
    customer_id = (
        F.when(F.col("_case") == "given", F.col("customer_id"))
        .when(new, F.col("_new_id"))
        .when(F.col("_case") == "email", email_match)
        .when(F.col("_case") == "phone", phone_match)
    )
    rule = (
        F.when(F.col("_case") == "given", F.lit("given"))
        .when(F.col("_case") == "nameless", F.lit("name_required"))
        .when(new, F.lit("created"))
        .when(F.col("_case") == "none", F.lit("verification_required"))
        .otherwise(F.lit("matched"))
    )
    resolved = req.select(
        "request_id", customer_id.cast("bigint").alias("customer_id"), rule.alias("match_rule"),
        "customer_name", "customer_phone", "customer_email", "customer_address", "_new_id",
    )
    new_customers = resolved.where(F.col("_new_id").isNotNull()).select(
        F.col("_new_id").alias("customer_id"),
        F.col("customer_name").alias("name"),
        F.col("customer_phone").alias("phone"),
        F.col("customer_email").alias("email"),
        F.col("customer_address").alias("address"),
        F.lit("regular").alias("customer_type"),
    )
    return resolved.select("request_id", "customer_id", "match_rule"), new_customers


def duplicate_customer_groups(t: Tables) -> DataFrame:
    """Connected components of customers linked by name key plus email or phone.

    Each customer is linked to the smallest id with the same name key and email,
    and with the same name key and phone, which connects just as all pairs would.
    """
    rows = t.customers.select(
        "customer_id",
        name_key("name").alias("_k"),
        blank_to_null("email").alias("email"),
        blank_to_null("phone").alias("phone"),
    ).where(F.col("_k").isNotNull())
    links = []
    for contact in ("email", "phone"):
        known = rows.where(F.col(contact).isNotNull())
        smallest = known.groupBy("_k", contact).agg(F.min("customer_id").alias("dst"))
        links.append(known.join(smallest, ["_k", contact]).select(F.col("customer_id").alias("src"), "dst"))
    groups = connected_components(links[0].union(links[1])).withColumnRenamed("node", "customer_id")
    labelled = t.customers.select("customer_id").join(groups, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id")
    )
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


# Reference SQL (DuckDB).

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_NK = "translate({c}, '" + _LOWER + "', '" + _LOWER.upper() + "')"


def _nk(c: str) -> str:
    return _NK.format(c=c)


_CHECKS_SQL = """
(SELECT DISTINCT ON (request_id) * FROM identity_checks ORDER BY request_id)
"""

MEMBER_BY_EMAIL_SQL = f"""
WITH r AS (SELECT * FROM {_CHECKS_SQL} WHERE email IS NOT NULL AND email <> ''),
cm AS (SELECT c.customer_id, c.name, c.customer_type, c.email, m.password_hash,
              m.date_of_birth, m.registration_date
       FROM customers c JOIN members m ON c.customer_id = m.customer_id),
best AS (SELECT email, arg_min(cm, customer_id) AS b FROM cm GROUP BY email)
SELECT r.request_id, b.b.customer_id AS customer_id, b.b.name AS name,
       b.b.customer_type AS customer_type, b.b.password_hash AS password_hash,
       b.b.date_of_birth AS date_of_birth, b.b.registration_date AS registration_date
FROM r JOIN best b ON r.email = b.email
"""

MEMBER_BY_ID_SQL = """
SELECT c.customer_id, c.name, c.phone, c.email, c.address, c.customer_type,
       m.date_of_birth, m.registration_date
FROM customers c LEFT JOIN members m ON c.customer_id = m.customer_id
WHERE c.customer_type = 'member'
"""

MEMBER_CANDIDATES_SQL = f"""
WITH r AS (SELECT request_id, {_nk('name')} AS k FROM {_CHECKS_SQL}
           WHERE name IS NOT NULL AND name <> ''),
m AS (SELECT customer_id, name, phone, email, {_nk('name')} AS k
      FROM customers WHERE customer_type = 'member')
SELECT r.request_id, m.customer_id, m.name, m.phone, m.email,
       CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY m.customer_id DESC) AS INTEGER)
           AS position
FROM r JOIN m ON r.k = m.k
"""

MATCH_CUSTOMER_SQL = f"""
WITH r AS (SELECT request_id, {_nk('name')} AS k, nullif(email, '') AS e FROM {_CHECKS_SQL}
           WHERE name IS NOT NULL AND name <> ''),
c AS (SELECT customer_id, {_nk('name')} AS k, email,
             (customer_type = 'member') AS is_member FROM customers)
SELECT r.request_id,
       (SELECT arg_max(c.customer_id, (coalesce(c.is_member, false), c.customer_id)) FROM c
        WHERE c.k = r.k AND (r.e IS NULL OR c.email = r.e)) AS customer_id,
       CASE WHEN r.e IS NOT NULL THEN 'name_email' ELSE 'name' END AS matched_by
FROM r
"""

_VERIFY_SQL = f"""
WITH r AS (SELECT request_id,
                  CASE WHEN name IS NULL OR name = '' THEN NULL ELSE {_nk('name')} END AS k,
                  nullif(email, '') AS e, nullif(phone, '') AS p FROM {_CHECKS_SQL}),
m AS (SELECT customer_id, {_nk('name')} AS k, email, phone FROM customers
      WHERE customer_type = 'member'),
v AS (SELECT r.*,
             CASE WHEN r.e IS NOT NULL THEN
                    (SELECT min(customer_id) FROM m WHERE m.k = r.k AND m.email = r.e)
                  WHEN r.p IS NOT NULL THEN
                    (SELECT min(customer_id) FROM m WHERE m.k = r.k AND m.phone = r.p)
             END AS verified,
             CASE WHEN r.e IS NOT NULL THEN 'email' WHEN r.p IS NOT NULL THEN 'phone' END
                 AS matched_on,
             (SELECT count(*) FROM m WHERE m.k = r.k) AS n
      FROM r)
"""

VERIFY_IDENTITY_SQL = _VERIFY_SQL + "SELECT request_id, verified AS customer_id, matched_on FROM v"

VERIFICATION_STATUS_SQL = _VERIFY_SQL + """
SELECT request_id,
       CASE WHEN k IS NULL THEN 'name_required'
            WHEN n = 0 THEN 'not_found'
            WHEN (e IS NOT NULL OR p IS NOT NULL) AND verified IS NOT NULL THEN 'verified'
            WHEN e IS NOT NULL OR p IS NOT NULL THEN 'mismatch'
            ELSE 'requires_verification' END AS status,
       CASE WHEN k IS NOT NULL AND n > 0 AND (e IS NOT NULL OR p IS NOT NULL) THEN verified END
           AS customer_id,
       CASE WHEN k IS NOT NULL THEN n END AS candidate_count
FROM v
"""
