"""Customer records that belong together because they share contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.components import connected_components
from kestrel.operators.materialize import materialize

PHONE_DIGITS = 10


def customer_contacts(shoppers: DataFrame) -> DataFrame:
    """Distinct (customer_id, contact): emails in lower case and the last ten digits of phones.

    Emails without @ and phones with fewer digits identify nobody and are left
    out; otherwise a contact need not be well formed.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = F.array(F.when(F.contains("email", F.lit("@")), F.lower("email")),
                       F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))))
    return (shoppers.where("customer_id is not null")
                    .select("customer_id", F.explode(F.array_compact(contacts)).alias("contact")).distinct())


def contact_groups(shoppers: DataFrame) -> DataFrame:
    """(customer_id, group_id, customers) for every customer.

    A group holds all customers connected by shared contacts, directly or through
    others, and is named by its smallest customer_id.  Rows without a customer_id
    are no customers and connect nobody.
    """
    contacts = materialize(customer_contacts(shoppers), "contacts")
    # Every customer of a contact is tied to one of them, so a contact of very many costs one link each.
    first = contacts.groupBy(F.col("contact").alias("c")).agg(F.min("customer_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = contacts.join(first, F.col("contact") == F.col("c")).select(F.col("customer_id").alias("a"), "b")
    groups = connected_components(links)
    named = (shoppers.select("customer_id").where("customer_id is not null").distinct()
                     .join(groups, F.col("customer_id") == F.col("node"), "left")
                     .select("customer_id", F.coalesce("component", "customer_id").alias("group_id")))
    sizes = named.groupBy(F.col("group_id").alias("g")).agg(F.count("*").alias("customers"))
    return named.join(sizes, F.col("group_id") == F.col("g")).drop("g")
