"""Captured database changes (binlog entries) into typed rows and current-state tables.

An entry is one statement: table, event type and a list of row images. Re-delivered batches repeat
whole entries under the same ``entry_id``; every operator here counts such an entry once, either by
dropping duplicate (entry_id, row_index) pairs or because it keeps one image per business key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.images import changed_names, image_json, image_map, image_value
from shopstream.functions.timefmt import is_datetime_text, text_date, text_hour

SHOP_DB = "shop"
ORDER_TABLE = "order_info"
LINE_TABLE = "order_detail"
USER_TABLE = "user_info"
ROW_EVENTS = ["INSERT", "UPDATE", "DELETE"]

# Topic of each forwarded table.
FORWARD_TOPICS = {ORDER_TABLE: "shop_order", LINE_TABLE: "shop_order_detail", USER_TABLE: "shop_user"}

ORDER_COLUMNS = ["id", "consignee", "consignee_tel", "total_amount", "order_status", "user_id", "payment_way",
                 "delivery_address", "order_comment", "out_trade_no", "trade_body", "create_time",
                 "operate_time", "expire_time", "tracking_no", "parent_order_id", "img_url", "province_id"]
LINE_COLUMNS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num"]
USER_COLUMNS = ["id", "login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday",
                "gender", "create_time", "operate_time"]

MONEY = "decimal(18,2)"


def shop_entries(entries: DataFrame, tables: list[str] | None = None,
                 events: list[str] | None = None) -> DataFrame:
    """ROWDATA entries of the shop database, optionally of some tables and event types.

    Plain column predicates, so they reach the Parquet scan as pushed filters.
    """
    cond = (F.col("database") == SHOP_DB) & (F.col("entry_type") == "ROWDATA")
    if tables is not None:
        cond &= F.col("table_name").isin(tables)
    if events is not None:
        cond &= F.col("event_type").isin(events)
    return entries.where(cond)


def row_images(entries: DataFrame) -> DataFrame:
    """One row per element of ``rows``: entry_id, row_index, table_name, event_type, execute_time,
    before, after."""
    return entries.select("entry_id", "table_name", "event_type", "execute_time",
                          F.posexplode("rows").alias("row_index", "_row")).select(
        "entry_id", F.col("row_index").cast("int").alias("row_index"), "table_name", "event_type",
        "execute_time", F.col("_row.before").alias("before"), F.col("_row.after").alias("after"))


def distinct_images(images: DataFrame) -> DataFrame:
    """Drop copies of re-delivered entries: one row per (entry_id, row_index)."""
    return images.dropDuplicates(["entry_id", "row_index"])


def change_feed(entries: DataFrame) -> DataFrame:
    """One flat row per captured row change of the shop database.

    ``image`` is the after image (before image for DELETE) as name -> text; ``changed`` lists the
    updated columns of an UPDATE.
    """
    images = distinct_images(row_images(shop_entries(entries, events=ROW_EVENTS)))
    is_delete = F.col("event_type") == "DELETE"
    return images.select(
        "entry_id", "row_index", "table_name", "event_type", "execute_time",
        image_map(F.when(is_delete, F.col("before")).otherwise(F.col("after"))).alias("image"),
        F.when(F.col("event_type") == "UPDATE", changed_names(F.col("after")))
        .otherwise(F.array().cast("array<string>")).alias("changed"))


def forward_rows(images: DataFrame) -> DataFrame:
    """Insert images of the forwarded tables as (entry_id, row_index, topic, value, execute_time)."""
    tables = list(FORWARD_TOPICS)
    topic = F.create_map(*[x for t in tables for x in (F.lit(t), F.lit(FORWARD_TOPICS[t]))])
    return images.select("entry_id", "row_index", topic[F.col("table_name")].alias("topic"),
                         image_json(F.col("after")).alias("value"), "execute_time")


def forwarded_images(entries: DataFrame) -> DataFrame:
    """Row images of inserts into the forwarded tables (copies of re-delivered entries kept)."""
    return row_images(shop_entries(entries, list(FORWARD_TOPICS), ["INSERT"]))


def forward_inserts(entries: DataFrame) -> DataFrame:
    """Inserts of orders, order lines and users as flat JSON messages with their topic.

    Columns: entry_id, row_index, topic, value, execute_time; a re-delivered entry counts once.
    """
    return forward_rows(distinct_images(forwarded_images(entries)))


def _inserted(entries: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """After images of a table's inserts, one column per name (text), plus entry_id, row_index and
    execute_time. Copies of re-delivered entries stay; keyed reducers drop them."""
    images = row_images(shop_entries(entries, [table], ["INSERT"]))
    return images.select("entry_id", "row_index", "execute_time",
                         *[image_value(F.col("after"), c).alias(c) for c in columns])


def first_per_key(rows: DataFrame, key: str) -> DataFrame:
    """The row with the least (entry_id, row_index) per key, via a mergeable min-aggregate."""
    rest = [c for c in rows.columns if c not in (key, "entry_id", "row_index")]
    best = F.min(F.struct("entry_id", "row_index", *rest)).alias("_b")
    return rows.groupBy(key).agg(best).select(key, "_b.*")


def order_inserts(entries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Inserted order images with a validity reason: NULL when id is non-empty and create_time is
    shaped yyyy-MM-dd HH:mm:ss. ``columns`` limits the image columns read (id and create_time are
    always read)."""
    wanted = ORDER_COLUMNS if columns is None else [c for c in ORDER_COLUMNS
                                                    if c in set(columns) | {"id", "create_time"}]
    rows = _inserted(entries, ORDER_TABLE, wanted)
    reason = (F.when(F.coalesce(F.length("id"), F.lit(0)) == 0, F.lit("no_id"))
              .when(~is_datetime_text(F.col("create_time")), F.lit("bad_create_time")))
    return rows.withColumn("reason", reason)


def decode_orders(entries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid captured orders, one per id (least entry_id), typed.

    All 18 columns as text except total_amount (decimal(18,2), NULL when not a number), plus
    create_date, create_hour (split from create_time, no zone shift), entry_id, execute_time.
    ``columns`` keeps only some image columns: the per-id reduction then shuffles just those.
    """
    valid = order_inserts(entries, columns).where(F.col("reason").isNull()).drop("reason")
    one = first_per_key(valid, "id")
    kept = [c for c in ORDER_COLUMNS if c in one.columns]
    return one.select(
        *[F.col(c).try_cast(MONEY).alias(c) if c == "total_amount" else F.col(c) for c in kept],
        text_date(F.col("create_time")).alias("create_date"), text_hour(F.col("create_time")).alias("create_hour"),
        "entry_id", "execute_time")


def order_rejects(entries: DataFrame) -> DataFrame:
    """Inserted orders that fail validation: entry_id, row_index, reason."""
    return (order_inserts(entries, []).where(F.col("reason").isNotNull())
            .select("entry_id", "row_index", "reason").dropDuplicates(["entry_id", "row_index"]))


def line_inserts(entries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    wanted = LINE_COLUMNS if columns is None else [c for c in LINE_COLUMNS if c in set(columns) | {"id", "order_id"}]
    rows = _inserted(entries, LINE_TABLE, wanted)
    reason = (F.when(F.coalesce(F.length("id"), F.lit(0)) == 0, F.lit("no_id"))
              .when(F.coalesce(F.length("order_id"), F.lit(0)) == 0, F.lit("no_order_id")))
    return rows.withColumn("reason", reason)


def decode_lines(entries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid captured order lines, one per id (least entry_id).

    Columns: id, order_id, sku_id, sku_name, img_url, order_price decimal(18,2), sku_num bigint,
    entry_id, arrival_time (the entry's execute_time; lines carry no time of their own).
    ``columns`` keeps only some image columns (id and order_id always).
    """
    valid = line_inserts(entries, columns).where(F.col("reason").isNull()).drop("reason")
    one = first_per_key(valid, "id")
    typed = {"order_price": F.col("order_price").try_cast(MONEY).alias("order_price"),
             "sku_num": F.col("sku_num").try_cast("bigint").alias("sku_num")}
    kept = [typed.get(c, F.col(c)) for c in LINE_COLUMNS if c in one.columns]
    return one.select(*kept, "entry_id", F.col("execute_time").alias("arrival_time"))


def line_rejects(entries: DataFrame) -> DataFrame:
    """Inserted order lines that fail validation: entry_id, row_index, reason."""
    return (line_inserts(entries, []).where(F.col("reason").isNotNull())
            .select("entry_id", "row_index", "reason").dropDuplicates(["entry_id", "row_index"]))


def insert_rejects(entries: DataFrame) -> DataFrame:
    """Every inserted order or order line that can't be decoded, with the first reason: no_id, bad_time or no_order_id.

    Columns: entry_id, row_index, table_name, reason, id, execute_time; a re-delivered entry counts once.
    """
    found = [inserts(entries, []).where(F.col("reason").isNotNull()).select(
        "entry_id", "row_index", F.lit(table).alias("table_name"), F.when(F.col("reason") == "bad_create_time", "bad_time").otherwise(F.col("reason")).alias("reason"),
        "id", "execute_time") for table, inserts in ((ORDER_TABLE, order_inserts), (LINE_TABLE, line_inserts))]
    return found[0].unionByName(found[1]).dropDuplicates(["entry_id", "row_index"])


def utc_datetime(text: Column) -> Column:
    """TIMESTAMP of yyyy-MM-dd HH:mm:ss text read as UTC, whatever the session zone; NULL if invalid."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def typed_user(cols: dict[str, Column]) -> list[Column]:
    """User columns typed from image text."""
    out = []
    for c in USER_COLUMNS:
        v = cols[c]
        if c == "id":
            v = v.try_cast("bigint")
        elif c == "birthday":
            v = F.try_to_date(v, "yyyy-MM-dd")
        elif c in ("create_time", "operate_time"):
            v = utc_datetime(v)
        out.append(v.alias(c))
    return out


def decode_users(entries: DataFrame) -> DataFrame:
    """Captured user inserts, one per 64-bit id (least entry_id), typed, with entry_id."""
    rows = _inserted(entries, USER_TABLE, USER_COLUMNS)
    typed = rows.select("entry_id", "row_index", *typed_user({c: F.col(c) for c in USER_COLUMNS}))
    one = first_per_key(typed.where(F.col("id").isNotNull()), "id")
    return one.select(*USER_COLUMNS, "entry_id")


def last_changes(entries: DataFrame, table: str, columns: list[str], key_type: str | None = None) -> DataFrame:
    """The last change per key of one table, applying INSERT/UPDATE/DELETE in (entry_id, row_index)
    order.

    Columns: key, entry_id, row_index, event_type, ``image`` (the texts of ``columns``) and changes
    (distinct changes of the key). Key and image are read from the after image, or the before image for
    a DELETE; only the named columns are shuffled. The distinct (entry_id, row_index) pairs are formed by a first aggregate and the per-key reduction
    by a second one; both are mergeable, so a key with many updates is combined map-side.
    """
    images = row_images(shop_entries(entries, [table], ROW_EVENTS))
    state = F.when(F.col("event_type") == "DELETE", F.col("before")).otherwise(F.col("after"))
    key = image_value(state, "id")
    if key_type:
        key = key.try_cast(key_type)
    image = F.struct(*[image_value(state, c).alias(c) for c in columns])
    keyed = (images.select(key.alias("key"), "entry_id", "row_index", "event_type", image.alias("image"))
             .where(F.col("key").isNotNull()))
    distinct = (keyed.groupBy("key", "entry_id", "row_index")
                .agg(F.any_value(F.struct("event_type", "image")).alias("_c")))
    last = F.max(F.struct("entry_id", "row_index", "_c")).alias("_last")
    return (distinct.groupBy("key").agg(last, F.count(F.lit(1)).alias("changes"))
            .select("key", F.col("_last.entry_id").alias("entry_id"), F.col("_last.row_index").alias("row_index"),
                    F.col("_last._c.event_type").alias("event_type"), F.col("_last._c.image").alias("image"), "changes"))


MERGED_ORDER_COLUMNS = ["id", "order_status", "user_id", "province_id", "total_amount", "payment_way",
                        "create_time", "operate_time", "tracking_no"]


def current_orders(entries: DataFrame) -> DataFrame:
    """Current state of every order not deleted: the after image of its last change.

    Columns: id, order_status, user_id, province_id, total_amount, payment_way, create_time,
    operate_time, tracking_no, last_entry_id, changes.
    """
    last = last_changes(entries, ORDER_TABLE, MERGED_ORDER_COLUMNS[1:]).where(F.col("event_type") != "DELETE")
    cols = []
    for c in MERGED_ORDER_COLUMNS:
        v = F.col("key") if c == "id" else F.col(f"image.{c}")
        cols.append((v.try_cast(MONEY) if c == "total_amount" else v).alias(c))
    return last.select(*cols, F.col("entry_id").alias("last_entry_id"), "changes")


def order_status_mix(entries: DataFrame) -> DataFrame:
    """Orders per creation day and current status; a deleted order has status ``deleted``."""
    last = last_changes(entries, ORDER_TABLE, ["create_time", "order_status"])
    status = F.when(F.col("event_type") == "DELETE", F.lit("deleted")).otherwise(F.col("image.order_status"))
    return (last.select(F.substring("image.create_time", 1, 10).alias("create_date"), status.alias("order_status"))
            .groupBy("create_date", "order_status").agg(F.count(F.lit(1)).alias("orders")))


def current_users(users: DataFrame, entries: DataFrame) -> DataFrame:
    """The user dimension: the snapshot with captured inserts, updates and deletes applied.

    Columns: the user columns plus ``source`` ("snapshot" when no change touched the id, else
    "binlog"). One shuffle join on id between the snapshot and the per-id last change.
    """
    last = last_changes(entries, USER_TABLE, USER_COLUMNS, key_type="bigint")
    img = {c: F.col(f"image.{c}") for c in USER_COLUMNS}
    changed = last.select(F.col("key").alias("_key"), (F.col("event_type") == "DELETE").alias("_deleted"),
                          F.struct(*typed_user(img)[1:]).alias("_img"))
    snap = users.select(*[F.col(c).cast(t) for c, t in zip(USER_COLUMNS, USER_TYPES)])
    joined = snap.join(changed, snap["id"] == changed["_key"], "full_outer")
    cols = []
    for c in USER_COLUMNS:
        if c == "id":
            cols.append(F.coalesce(F.col("_key"), F.col("id")).alias("id"))
        else:
            cols.append(F.when(F.col("_key").isNotNull(), F.col(f"_img.{c}")).otherwise(F.col(c)).alias(c))
    source = F.when(F.col("_key").isNotNull(), F.lit("binlog")).otherwise(F.lit("snapshot"))
    return (joined.where(~F.coalesce(F.col("_deleted"), F.lit(False)))
            .select(*cols, source.alias("source")))


USER_TYPES = ["bigint", "string", "string", "string", "string", "string", "string", "date", "string",
              "timestamp", "timestamp"]
