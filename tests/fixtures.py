"""Small hand-made raw tables with stated results. All rows are made up for
the tests; times are in 2018 at midnight unless shown."""

from orderlens.schemas import RAW_SCHEMAS

AS_OF = "2018-01-10"

# id, status, purchase, approved, carrier, delivered, estimate
ORDERS = [
    ("o1", "delivered", "2018-01-01 00:00:00", "2018-01-01 06:00:00", "2018-01-02 06:00:00",
     "2018-01-04 12:00:00", "2018-01-10 00:00:00"),
    ("o2", "delivered", "2018-01-01 12:00:00", None, "2018-01-03 00:00:00", "2018-01-05 00:00:00",
     "2018-01-05 00:00:00"),
    ("o3", "delivered", "2018-01-02 00:00:00", "2018-01-03 12:00:00", "2018-01-03 00:00:00",
     "2018-01-05 06:00:00", "2018-01-05 00:00:00"),
    ("o4", "delivered", "2018-01-02 00:00:00", "2018-01-02 00:00:00", "2018-01-03 00:00:00", None,
     "2018-01-09 00:00:00"),
    ("o5", "delivered", "2018-01-03 00:00:00", "2018-01-03 00:00:00", None, "2018-01-02 00:00:00", None),
    ("o6", "shipped", "2018-01-03 00:00:00", "2018-01-03 00:00:00", "2018-01-04 00:00:00", None,
     "2018-01-09 00:00:00"),
    ("o7", "processing", "2018-01-03 00:00:00", "2018-01-03 00:00:00", None, None, "2018-01-10 00:00:00"),
    ("o8", "created", None, None, None, None, None),
    ("o9", "canceled", "2018-01-03 00:00:00", "2018-01-03 00:00:00", "2018-01-04 00:00:00", None,
     "2018-01-09 00:00:00"),
]


def orders_df(spark, rows=ORDERS):
    return spark.createDataFrame([(r[0], f"c_{r[0]}", *r[1:]) for r in rows], RAW_SCHEMAS["shop_orders"])


def items_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["order_items"])
