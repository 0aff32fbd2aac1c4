import datetime as dt

from dockyard.functions import surrogate_key
from dockyard.schemas import CUSTOMER_SERVICE, DAILY_DELIVERY, feed_schema
from dockyard.session import new_work_dir
from dockyard.streaming.views import ticket_delivery_links

JAN = [dt.date(2025, 1, d) for d in range(1, 10)]


def test_links_follow_both_feeds_in_any_order(spark):
    """Tickets before their delivery, corrections of both sides and late, older reports."""
    tickets = [  # report date, ticket, delivery; made up for the test
        [(JAN[3], "t1", "d1"), (JAN[3], "t2", "d9"), (JAN[3], "t3", None), (JAN[3], None, "d1")],
        [(JAN[1], "t1", "d2")],
        [(JAN[5], "t2", "d2"), (JAN[3], "t1", "d1")]]
    deliveries = [  # report date, delivery, customer, carrier
        [(JAN[2], "d2", "Ann", "slow"), (JAN[2], None, "Nobody", "none")],
        [(JAN[4], "d1", "Bob", "fast")],
        [(JAN[3], "d1", "Eve", "late report"), (JAN[6], "d2", "Ann", "new")]]
    folders = [new_work_dir(spark, "feed") for _ in range(2)]
    schemas = [feed_schema(CUSTOMER_SERVICE), feed_schema(DAILY_DELIVERY)]
    root = new_work_dir(spark, "links")
    for parts in zip(tickets, deliveries):
        names = (["report_date", "ticket_id", "delivery_id"],
                 ["report_date", "delivery_id", "customer_name", "carrier_name", "customer_address", "route_code"])
        rows = (parts[0], [(*r, "Quay 1", "R1") for r in parts[1]])
        for folder, schema, columns, part in zip(folders, schemas, names, rows):
            given = [tuple(dict(zip(columns, r)).get(c) for c in schema.names) for r in part]
            spark.createDataFrame(given, schema).coalesce(1).write.mode("append").parquet(folder)
        links = ticket_delivery_links(spark, *[spark.readStream.schema(s).parquet(f) for s, f in zip(schemas, folders)], root)
    keys = {r.name: r.key for r in spark.createDataFrame([("Ann", "Quay 1"), ("Bob", "Quay 1")], "name string, at string")
            .select("name", surrogate_key("name", "at").alias("key")).collect()}
    assert {tuple(r) for r in links.collect()} == {
        ("t1", "d1", keys["Bob"], "fast", "R1"), ("t2", "d2", keys["Ann"], "new", "R1"),
        ("t3", None, None, None, None), (None, "d1", keys["Bob"], "fast", "R1")}
    assert links.count() == 4
