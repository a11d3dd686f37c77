"""Tests for validating delivered files against source constraints, using synthetic records."""

from __future__ import annotations

from datetime import date

import pytest

from tallylake import Lineage, model
from tallylake.cli import main
from tallylake.plans.analyze import TableValidationError, publish_analyses
from tallylake.plans.curate import CurationRun
from tallylake.quality.integrity import foreign_key_violations
from tallylake.quality.screening import validate_deliveries
from tallylake.sources.dataset import read_table
from tests.support import bag, supplied

RECORDS = {
    model.PRODUCT_LINES: ["Boats,,,"],
    model.PRODUCTS: [
        "P1,Skiff,Boats,1:10,Yard,Oak,5,1,2",
        "P2,Tug,Boats,1:10,Yard,Tin,32768,1,2",
    ],
    model.OFFICES: ["X,Town,5,Lane,,,Ay,1,NA"],
    model.EMPLOYEES: [
        "1,Head,F,x1,e,X,,Boss",
        "2,Own boss,F,x1,e,X,2,Rep",
        "3,No office,F,x1,e,Y,1,Boss",
        "4,Below three,F,x1,e,X,3,Boss",
        "5,Moved since,F,x1,e,X,1,Rep",
        "5,Below four,F,x1,e,X,4,Rep",
    ],
    model.CUSTOMERS: [
        "1,No rep,L,F,5,Lane,,Town,,,Ay,,",
        "2,No city,L,F,5,Lane,,,,,Ay,,",
        "3,Unknown rep,L,F,5,Lane,,Town,,,Ay,999,",
        "4,Refused rep,L,F,5,Lane,,Town,,,Ay,5,",
        "5,Admitted rep,L,F,5,Lane,,Town,,,Ay,2.0,",
    ],
    model.ORDERS: [
        "10,2025-01-02,2025-01-09,,On Hold,,1",
        "10.0,2025-01-02,2025-01-09,2025-01-05,Shipped,,1",
        "10,2025-01-02,2025-01-09,2025-02-30,Disputed,,1",
        "20,2025-01-02,2025-01-09,,On Hold,,2",
    ],
    model.ORDER_DETAILS: ["10,P1,3,1.5,1", "10,P2,3,1.5,2", "20,P1,3,1.5,1"],
}


def test_rejections_cascade_and_latest_valid_record_per_key_is_kept(
    lake, tmp_path, capsys
):
    for table, records in RECORDS.items():
        folder = tmp_path / "inbox" / table.name
        folder.mkdir(parents=True)
        (folder / "1.csv").write_text("\n".join([",".join(table.columns), *records]))

    input_dir = str(tmp_path / "inbox")
    main(
        ["screen", "--root", lake.root, "--name", lake.name, "--deliveries", input_dir]
    )

    assert capsys.readouterr().out.splitlines() == [
        "customers accepted: 2",
        "customers bad_city: 1",
        "customers unknown_salesrepemployeenumber: 2",
        "employees accepted: 2",
        "employees superseded: 1",
        "employees unknown_officecode: 1",
        "employees unknown_reportsto: 2",
        "offices accepted: 1",
        "orderdetails accepted: 1",
        "orderdetails unknown_ordernumber: 1",
        "orderdetails unknown_productcode: 1",
        "orders accepted: 1",
        "orders bad_shippeddate: 1",
        "orders superseded: 1",
        "orders unknown_customernumber: 1",
        "productlines accepted: 1",
        "products accepted: 1",
        "products bad_quantityinstock: 1",
    ]
    accepted_df = lake.curated.table("screened_orders")
    assert bag(accepted_df.select("ordernumber", "status")) == {(10, "Shipped"): 1}
    rejected_df = lake.quarantine.table("screened_orders").filter(
        "verdict = 'bad_shippeddate'"
    )
    assert bag(rejected_df.select("record_number", "shippeddate")) == {
        (3, "2025-02-30"): 1
    }


def test_validation_is_required_before_analysis_and_removes_orphans(spark, lake):
    deliveries = read_table(spark, supplied("sf0.1"), "landing_files")
    CurationRun(lake).curate_deliveries(
        deliveries, [model.ORDER_DETAILS, model.PRODUCTS]
    )
    with pytest.raises(
        TableValidationError, match=r"priceeach has \d+ values.*products has \d+ rep"
    ):
        publish_analyses(lake, ["product_ranking"], date.max)

    validate_deliveries(lake, deliveries, Lineage())
    assert not bag(
        foreign_key_violations(lambda table: lake.curated.table(f"screened_{table}"))
    )
    publish_analyses(lake, ["product_ranking"], date.max, screened=True)
    rows_per_product = bag(
        lake.presentation.table("product_ranking").select("productcode")
    )
    assert set(rows_per_product.values()) == {1}
