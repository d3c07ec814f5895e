"""Tests for catalogue parsing, CSV reads and writes, and fuzzy product name matching."""

from __future__ import annotations

import pytest

from slicehouse.catalogue import queries
from slicehouse.catalogue.csv_files import read_csv, write_csv
from slicehouse.catalogue.records import ingest, parse
from slicehouse.generators import cycle
from slicehouse.generators.products import ReleaseRequest
from slicehouse.generators.queries import catalogue_cycle
from slicehouse.sources.folder import DataFolder
from slicehouse.sources.schemas import CATALOGUE_RECORDS
from tests.awkward import MALFORMED_RECORDS
from tests.brute_force import normalize_name, edit_distance
from tests.support import (
    RUN_TIME,
    to_multiset,
    create_df,
    stopped_at,
    values,
    write_tables,
)

ENTRY_COLUMNS = ("status", "name", "category", "sub_category")
LONG_NAME = 'a "b", ' * 50_000
VALID_RECORDS = {
    "Desk,Office,Tables,0": ("available", "Desk", "Office", "Tables"),
    ' O\'Neil\\ ,стол, ,"1"': ("downloaded", " O'Neil\\ ", "стол", " "),
    '"a,b","""","two\nlines","0"': ("available", "a,b", '"', "two\nlines"),
    '"dos\r\nline","mac\rline",#null,1': (
        "downloaded",
        "dos\r\nline",
        "mac\rline",
        "#null",
    ),
    '"ends in \\",c,s,0': ("available", "ends in \\", "c", "s"),
    "#1 seller,c,s,0": ("available", "#1 seller", "c", "s"),
    '"' + LONG_NAME.replace('"', '""') + '",c,s,1': ("downloaded", LONG_NAME, "c", "s"),
}


@pytest.fixture
def records(spark):
    return create_df(
        spark, CATALOGUE_RECORDS, enumerate([*VALID_RECORDS, *MALFORMED_RECORDS], 1)
    )


def test_ingest_parses_valid_records_and_keeps_raw_text_of_rejects(records, warehouse):
    valid_df, rejected_df = ingest(records, warehouse)
    assert to_multiset(valid_df, *ENTRY_COLUMNS) == to_multiset(VALID_RECORDS.values())
    assert to_multiset(rejected_df, "csv_text") == to_multiset(zip(MALFORMED_RECORDS))


def test_catalogue_round_trips_through_csv(spark, records, tmp_path, as_if_large):
    write_csv(parse(records), str(tmp_path / "catalogue"))
    reloaded_df = parse(read_csv(spark, str(tmp_path / "catalogue")))
    assert to_multiset(
        reloaded_df.dropna(), "record_no", *ENTRY_COLUMNS
    ) == to_multiset(
        (record_no, *entry) for record_no, entry in enumerate(VALID_RECORDS.values(), 1)
    )
    rejected = to_multiset(
        reloaded_df.filter("status = 'rejected'"), "record_no", "csv_text"
    )
    assert rejected == to_multiset(enumerate(MALFORMED_RECORDS, len(VALID_RECORDS) + 1))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_splits_records_and_preserves_malformed_text(
    spark, tmp_path, line_end
):
    csv_texts = [
        '"unclosed,c,s,0',
        "next,c,s,0",
        '"two\nlines",c,s,0',
        "too,few",
        "",
        '12" pipe,c,s,0',
    ]
    csv_texts += ["a,b,c,d,e", '"unclosed again', "last,c,s,1"]
    path = tmp_path / "products.csv"
    header = "Product Name,Category,Sub-Category,downloaded"
    path.write_bytes(line_end.join([header, *csv_texts]).encode())
    assert to_multiset(read_csv(spark, str(path))) == to_multiset(
        enumerate(csv_texts, 1)
    )


def test_read_csv_keeps_all_valid_records_in_malformed_supplier_file(
    spark, medium_dir, tmp_path
):
    records_df = DataFolder(spark, medium_dir).catalogue_records()
    csv_texts = [text for _, text in sorted(records_df.collect())]
    (tmp_path / "products.csv").write_bytes(
        "\n".join(["header", *csv_texts, ""]).encode()
    )
    reloaded_df = parse(read_csv(spark, str(tmp_path / "products.csv")))
    assert to_multiset(parse(records_df).dropna(), *ENTRY_COLUMNS) <= to_multiset(
        reloaded_df, *ENTRY_COLUMNS
    )


def test_cycle_releases_each_available_record_once_and_preserves_others(
    spark, awkward_dir
):
    original = parse(DataFolder(spark, awkward_dir).catalogue_records()).collect()
    rows = catalogue_cycle(spark, awkward_dir).collect()

    assert to_multiset(row[:6] for row in rows) == to_multiset(
        (
            record_no,
            status.replace("available", "released"),
            *fields,
            text if status == "rejected" else None,
        )
        for record_no, text, status, *fields in original
    )
    released = sorted(
        (row.product_id, row.release_round) for row in rows if row.release_round
    )
    first_id = values(DataFolder(spark, awkward_dir).source("products"), "id")[-1] + 1
    expected_rounds = [1] * -(len(released) // -2) + [2] * (len(released) // 2)
    assert released == list(enumerate(expected_rounds, first_id))


def test_release_resumes_same_round_after_crash_before_csv_write(spark, tmp_path):
    shop = DataFolder(spark, write_tables(tmp_path / "shop"))
    catalogue = cycle.CatalogueCycle(str(tmp_path / "editions"), shop, shop)
    csv_texts = ['"broken', *(f"p{record_no},c,s,0" for record_no in range(2, 8))]
    catalogue.start(create_df(spark, CATALOGUE_RECORDS, enumerate(csv_texts, 1)))

    with stopped_at(cycle, "write_csv"):
        catalogue.release(ReleaseRequest(2, 1, RUN_TIME))
    assert values(catalogue.release(ReleaseRequest(2, 1, RUN_TIME)), "product_id") == [
        1,
        2,
    ]
    catalogue.release(ReleaseRequest(100, 1, RUN_TIME))

    assert values(shop.source("products"), "name") == [
        f"p{record_no}" for record_no in range(2, 8)
    ]
    assert to_multiset(parse(catalogue.read()), "status") == {
        ("downloaded",): 6,
        ("rejected",): 1,
    }


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_near_matches_equal_pairs_with_edit_distance_one_or_two(request, spark, tables):
    folder = DataFolder(spark, request.getfixturevalue(tables))
    available = (
        parse(folder.catalogue_records()).filter("status = 'available'").collect()
    )
    products = folder.source("products").select("id", "name").dropna().collect()
    expected = [
        (entry.record_no, product.id, distance)
        for entry in available
        for product in products
        if abs(len(normalize_name(entry.name)) - len(normalize_name(product.name))) <= 2
        and (
            distance := edit_distance(
                normalize_name(entry.name), normalize_name(product.name)
            )
        )
        in (1, 2)
    ]
    assert expected
    assert to_multiset(
        queries.catalogue_near_matches(spark, folder.path)
    ) == to_multiset(expected)
