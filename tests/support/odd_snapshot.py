"""Build a snapshot with edge-case rows added to every table. All added data, including malformed files, is synthetic."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.dock import NOW, make_feed_config
from wharfline.queries.snapshot import CUSTOMERS, ORDERS, SCHEMAS

_DAY = timedelta(days=1)
_HOUR = timedelta(hours=1)


def write_edge_case_snapshot(source_dir: Path, output_dir: Path) -> None:
    """Copy a snapshot's tables to `output_dir`, appending the edge-case rows."""
    rows_by_table = {
        "feed_config": _FEEDS,
        "config_uploads": _UPLOADS,
        "landing_folders": _FOLDERS,
        "landing_files": [
            _make_file_row(path, content, NOW - (40 - i % 7) * _HOUR)
            for i, (path, content) in enumerate(_PENDING_FILES)
        ],
        "moved_files": [
            _make_file_row(path, content, NOW - 9 * _DAY)
            for path, content in _MOVED_FILES
        ],
        "load_audit": _AUDIT_ROWS,
        "bronze_orders": _ORDER_ROWS,
        "bronze_customers": _CUSTOMER_ROWS,
    }
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_rows = pa.Table.from_pylist(rows_by_table.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_rows]), output_dir / f"{name}.parquet"
        )


def _make_feed_config(
    config_id: int, name: str, target: str, **overrides: object
) -> dict:
    _, schema, table = target.split(".")
    return make_feed_config(
        config_id, name, target_schema=schema, target_table=table, **overrides
    )


def _make_file_row(path: str, content: str | list | None, modified_at: object) -> dict:
    content_fields = (
        {"parquet_rows": content, "size_bytes": 900}
        if isinstance(content, list)
        else {"content": content}
    )
    return {
        "file_path": path,
        "size_bytes": len(str(content or "").encode()),
        "modified_at": modified_at,
    } | content_fields


def _make_audit_row(
    audit_id: str, file_name: str, status: str, days_ago: int, **overrides: object
) -> dict:
    started_at = NOW - days_ago * _DAY
    return {
        "audit_id": audit_id,
        "run_id": f"run-{days_ago}",
        "config_id": -1,
        "source_name": "ODD",
        "source_file": file_name,
        "source_path": f"/in/orders/{file_name}",
        "target_table": ORDERS,
        "start_timestamp": started_at,
        "end_timestamp": started_at + timedelta(microseconds=1_500_001),
        "records_read": 2,
        "records_written": 2 if status == "SUCCESS" else 0,
        "status": status,
        "processed_timestamp": NOW,
    } | overrides


def _make_target_row(file_name: str, days_ago: int, **payload: object) -> dict:
    lineage = {
        "_source_file_name": file_name,
        "_source_file_path": f"/in/orders/{file_name}",
        "_config_id": -1,
    }
    return (
        lineage
        | {"_run_id": f"run-{days_ago}", "_ingestion_timestamp": NOW - days_ago * _DAY}
        | payload
    )


_FEEDS = [
    _make_feed_config(
        -1,
        "orders",
        ORDERS,
        file_format=" csv ",
        load_type="append\t",
        source_path=" /in/orders// ",
    ),
    _make_feed_config(-2, "orders", ORDERS, active_flag=None),
    _make_feed_config(9001, "orders", ORDERS, file_name_pattern=" [!A-C]*.CSV "),
    _make_feed_config(
        9002,
        "customers",
        CUSTOMERS,
        delimiter_name=";",
        infer_schema_flag=False,
        archive_path=" ",
        error_path=None,
    ),
    _make_feed_config(
        9003,
        "events",
        "lake.telemetry.device_events",
        file_format="JSON",
        delimiter_name=None,
        header_flag=None,
    ),
    _make_feed_config(
        9004,
        "meters",
        "lake.telemetry.meter_readings",
        delimiter_name="\t",
        header_flag=False,
        infer_schema_flag=False,
    ),
    _make_feed_config(
        9005,
        "ships",
        "lake.logistics.shipments",
        file_format="parquet",
        delimiter_name="COLON",
    ),
    _make_feed_config(
        9006, "stock", "lake.inventory.stock_counts", delimiter_name=" Pipe"
    ),
    _make_feed_config(
        9007,
        "products",
        "lake.retail.bronze_products",
        file_format="JSON",
        load_type="overwrite",
    ),
    _make_feed_config(
        9008, "mixed", "lake.it's odd.my-table", file_name_pattern="a?.csv"
    ),
    _make_feed_config(
        9009,
        "mixed",
        "lake.it's odd.my-table",
        file_name_pattern="b*",
        load_type="OVERWRITE",
    ),
    _make_feed_config(
        9010,
        "mixed",
        "lake.it's odd.my-table",
        file_name_pattern="*.json",
        file_format="JSON",
    ),
    _make_feed_config(9011, "merge", ORDERS, load_type="MERGE"),
    _make_feed_config(9012, "locked", ORDERS),
    _make_feed_config(9013, "mixed", ORDERS, file_name_pattern="\t"),
    _make_feed_config(9014, "nowhere", ORDERS, source_path=" "),
]

_FOLDERS = [
    {"folder_path": f"/in/{name}", "listable": name != "locked"}
    for name in (
        "orders",
        "customers",
        "events",
        "meters",
        "ships",
        "stock",
        "products",
        "mixed",
        "merge",
        "locked",
    )
]

_PENDING_FILES = [
    (
        "/in/orders/_hidden [1] 100%+'.csv",
        '\ufeff\n \nNOTE,Order_ID\r\n" a, \\"b\\"",1\r\n\r\n"open,2\r\nx,3,surplus',
    ),
    (
        "/in/orders/.carriage:returns.csv",
        "order_id,order_ts,_RUN_ID\r4,2025-03-01,mine\r\t\r,2025-03-01 10:11:12\r",
    ),
    (
        "/in/orders/header twice.csv",
        "order_id,coupon_code\n5,A\norder_id,coupon_code\n",
    ),
    ("/in/orders/notes only.csv", 'note\nnote\n""\nÜbergröße 😀\n'),
    ("/in/orders/no such day.csv", "order_id,order_ts,never_added\n6,2025-02-30,x\n"),
    ("/in/orders/too large.csv", "order_id,quantity\n7,2147483648\n"),
    ("/in/orders/fraction.csv", "order_id,quantity\n7,2.5\n"),
    (
        "/in/orders/limits.csv",
        "order_id,quantity,amount\n-9223372036854775808,-2147483648,7\n+8,007,-.5\n",
    ),
    ("/in/orders/digit coupons.csv", "order_id,coupon_code\n8,007\n8,0100\n"),
    ("/in/orders/null.csv", None),
    ("/in/orders/blank.csv", " \n\t\r\n"),
    ("/in/orders/really parquet.csv", [{"shipment_no": "S1"}]),
    ("/in/orders/again.csv", "order_id\n9\n9\n"),
    ("/in/orders/unaudited.csv", "order_id\n9\n9\n"),
    ("/in/orders/half.csv", "order_id\n10\n11\n"),
    ("/in/orders/below/deep.csv", "order_id\n12\n"),
    (
        "/in/customers/c1.csv",
        'Customer_ID;country;opted_in;signup_date;city\n1; de ;TRUE;2024-02-29;"a;b"\n1;at\n;fr\n',
    ),
    ("/in/customers/c2.csv", "customer_id;opted_in\n2;yes\n"),
    (
        "/in/events/e1.json",
        '[]\n[{"event_id":1,"samples":[]},{"samples":[null,{"value":2}]}]\n{}\n 7\n{"kind":"a"} x\n[1]',
    ),
    (
        "/in/events/e2.json",
        '\ufeff{"device":{"serial":null},"kind":"Ü\\n","a b, c":{"d":[[1.5]]}}\r{"device":null}',
    ),
    (
        "/in/events/mistyped.json",
        '{"event_id":"8","kind":7,"device":{"serial":12,"battery":"85","firmware":"f"},"samples":"none"}\n'
        '{"event_id":9,"kind":{"a":1},"device":[1],"samples":[{"name":1,"unit":"u","value":"2"},3,{"value":4}]}',
    ),
    ("/in/events/only corrupt.json", '{\n  "event_id": 1\n}\n'),
    ("/in/events/no record.json", "[]\n"),
    ("/in/meters/narrow.txt", "\n007\t\n008\t1.50\tcut\n007\t\n"),
    ("/in/meters/wide.txt", 'a\tb\t"c\td"\te\tf\tg\nshort\n'),
    (
        "/in/ships/s1.parquet",
        [None, {"destination": {}, "parcel_grams": []}, {"parcel_grams": [None, 1]}],
    ),
    ("/in/ships/no rows.parquet", []),
    ("/in/ships/text.parquet", "PAR1 is only how this text starts"),
    (
        "/in/stock/s1.csv",
        "SKU|pallet_code|damaged|counted_on\n000042|123456789012345678901||\n43|7|False|\n",
    ),
    (
        "/in/stock/s2.csv",
        "sku|pallet_code|remark\n44|123456789012345678901|1.50\n45|1.5|007\n",
    ),
    (
        "/in/products/p1.json",
        '{"product_id":1,"price":2}\n{"product_id":1,"price":1.5}\n{"title":"no id"}\n',
    ),
    (
        "/in/products/p2.json",
        '{"product_id":1,"price":1.5,"tags":[]}\nbroken\n{"product_id":2,"in_stock":true}\n'
        '{"product_id":3,"title":5,"price":"9.5","in_stock":"true",'
        '"tags":["a",1],"box":{"height_mm":"1","width_mm":2}}',
    ),
    ("/in/products/p3.json", ""),
    ("/in/mixed/a1.csv", "x\n1\n"),
    ("/in/mixed/b1.csv", "y\n1\n2\n"),
    ("/in/mixed/c1.json", '{"Y":"text","z":1}'),
    ("/in/mixed/stray.txt", "x\n1\n"),
    ("/in/merge/m.csv", "order_id\n1\n"),
    ("/in/locked/l.csv", "order_id\n1\n"),
]

_MOVED_FILES = [
    ("/done/orders/20250226_000001_lost.csv", "order_id,quantity\n20,x\n"),
    ("/done/orders/20250226_001001_lost.csv", "order_id,quantity\n20,3\n21,\n"),
    ("/done/orders/20250225_235901_cold.csv", None),
    ("/done/orders/20250230_000000_no such day.csv", "order_id\n9\n9\n"),
    ("/done/orders/renamed by hand.csv", None),
    ("/bad/orders/20250101_000000_retry.csv", "order_id\nx\n"),
    ("/bad/orders/20250102_000000_retry.csv", "order_id\n22\n"),
    ("/bad/orders/20250102_000000_lost.csv", "order_id\n23\n"),
    ("/bad/orders/20250102_000000_still bad.csv", "order_id\n"),
]

_AUDIT_ROWS = [
    _make_audit_row("a1", "again.csv", "SUCCESS", 9),
    _make_audit_row("a1", "again.csv", "SUCCESS", 9),
    _make_audit_row(
        "a1",
        "again.csv",
        "FAILED",
        9,
        error_message="Cannot move 'a' to 'b, try 12\r\n\tat somewhere",
    ),
    _make_audit_row("a2", "again.csv", "SUCCESS", 8, end_timestamp=NOW - 9 * _DAY),
    _make_audit_row("a3", "lost.csv", "SUCCESS", 8),
    _make_audit_row("a4", "cold.csv", "SUCCESS", 8, records_written=1),
    _make_audit_row("a5", "lost.csv", "FAILED", 8),
    _make_audit_row("a6", "retry.csv", "FAILED", 7, error_message=" "),
    _make_audit_row("a7", "retry.csv", "FAILED", 6),
    _make_audit_row("a8", "half.csv", "SUCCESS", 6, config_id=404),
    _make_audit_row("a9", "*", "SKIPPED", 1, source_path="/in/orders", config_id=9001),
    _make_audit_row("a0", "*", "success", 1, source_path="/in/orders", config_id=9001),
    *(
        _make_audit_row(
            f"w{week}", f"week {week}.csv", "FAILED", 7 * week, config_id=9011
        )
        for week in (2, 3, 5, 6)
    ),
]

_ORDER_ROWS = [
    _make_target_row(
        "again.csv", 9, order_id=9, order_status=" paid ", currency="eur ", amount=-0.5
    ),
    _make_target_row(
        "again.csv", 8, order_id=9, customer_id=-7, order_ts=NOW, order_status=""
    ),
    _make_target_row("again.csv", 8, order_id=9, customer_id=-7, note="😀 "),
    _make_target_row("unaudited.csv", 5, order_id=9),
    _make_target_row("unaudited.csv", 5, order_id=9),
    _make_target_row("half.csv", 5),
]

_CUSTOMER_ROWS = [
    _make_target_row("c0.csv", 8, customer_id=-7, country=" se"),
    _make_target_row("c0.csv", 8, customer_id=-7, country="SE ", changed_at=NOW),
    _make_target_row("c0.csv", 8),
]

_SETTINGS = "*,csv,comma,true,true,/in/merge,lake,shop,merged"
_UPLOADS = [
    {"upload_id": upload_id, "uploaded_at": NOW - hours_ago * _HOUR, "content": content}
    for upload_id, hours_ago, content in [
        (
            -1,
            2,
            f'\ufeff\r\nany header\r9011, é ,{_SETTINGS}, append ,"/a,b",  ,TRUE,surplus\r\r',
        ),
        (
            -2,
            2,
            f"h\n9011,older,{_SETTINGS},append\n9500,b,{_SETTINGS},merge\n9500,a,{_SETTINGS},append,,,yes",
        ),
        (-3, 1, f"h\n 9501,a,{_SETTINGS},append\n9502,a,{_SETTINGS},\tappend\n9503"),
        (-4, 0, "only a header\n"),
        (-5, 0, None),
    ]
]
