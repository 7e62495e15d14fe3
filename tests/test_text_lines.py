"""Line numbers of files that are read in many parts, and a build from files on disk."""

from __future__ import annotations

import pytest

from rfmstore import jobs
from rfmstore.session import scratch_path
from rfmstore.sources.store import FeatureStore

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"


def write(folder, files: dict[str, str]) -> None:
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode("ISO-8859-1"))


def test_build_from_a_folder(spark, tmp_path):
    # Made-up exports: other column orders, both time formats, and lines that are wrong on purpose.
    write(tmp_path, {
        "shop.csv": f'{HEADER}\n1,x,"a, ""b""",2,2024-01-05 10:00:00,1.50,7.0,France\n\n2,x,b,two,2024-01-05 10:00:00,1,7,France\n',
        "2024/us.csv": "Till,Price,Country,invoice,stockcode,Customer ID,InvoiceDate,Quantity,Description\r\n"
                       "9,0.25,Spain,3,y,8.0,1/31/2024 09:30,4,caf\u00e9\r\n9,0.25,Spain,3,y,8.0,2/31/2024 09:30,4,d\r\n",
        "bad.csv": "Invoice,StockCode\n4,z\n\n",
    })
    store_path = scratch_path(spark, "files-test")
    aside = {tuple(r) for r in jobs.build_from_csv_files(spark, str(tmp_path), store_path).collect()}
    assert aside == {
        ("shop.csv", 4, "2,x,b,two,2024-01-05 10:00:00,1,7,France"),
        ("2024/us.csv", 3, "9,0.25,Spain,3,y,8.0,2/31/2024 09:30,4,d"),
        ("bad.csv", 2, "4,z"),
    }
    stored = FeatureStore(spark, store_path).latest().select("customer_id", "monetary", "snapshot_date").collect()
    assert {(r[0], r[1], str(r[2])) for r in stored} == {("7", 3.0, "2024-01-31"), ("8", 1.0, "2024-01-31")}
