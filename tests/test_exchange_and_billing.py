"""Documents keep any text, and the billing lines add up. All rows are made up for the test."""

import datetime as dt

from carestar import schemas
from carestar.plans import billing, exchange, silver
from carestar.session import scratch_path

RUN = dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)


def feed(spark, name, rows):
    return spark.createDataFrame([(*r[:-1], dt.datetime(2025, r[-1], 1)) for r in rows], schemas.feed_schema(name))


def stays(spark):
    return feed(spark, "encounters", [
        ("e1", "p1", None, " i10", "2025-01-01", "2025-01-03", "10.00", 1), ("e1", "p1", None, " i10", "2025-01-01", "2025-01-03", "10.00", 1),
        ("e1", "p1", None, " i10", "2025-01-01", "2025-01-03", "12.50", 3), ("e2", "p2", "d", None, "2025-02-01", "2025-02-01", "$1,000.25", 2),
        ("e3", "p1", "d", "", "2025-02-05", "2025-02-01", "7", 2)])


def test_written_documents_keep_every_value(spark):
    odd = 'a "b"\\\n\r\t é😀 \x01'
    patients = feed(spark, "patients", [("p1", odd, None, "1980-02-29", None, "", 1)])
    given = feed(spark, "medications", [("m2", "e1", "p9", odd, None, "", None, 1), ("m3", "e1", None, "b", "1", "iv", "2025-01-01T10:00:00.000001Z", 1),
                                        ("m1", "e1", None, None, None, None, None, 1), ("m4", None, "p1", "b", "1", "iv", None, 1)])
    documents = exchange.stay_documents(silver.silver_patients(patients, RUN), silver.silver_encounters(stays(spark), RUN),
                                        silver.silver_medications(given, RUN))
    written = exchange.write_documents(documents, scratch_path(spark, "documents"))
    rows = {r.encounter_id: r for r in written.collect()}
    assert rows == {r.encounter_id: r for r in documents.collect()} and set(rows) == {"e1", "e2"}
    assert rows["e1"].patient.first_name == odd and rows["e1"].patient.gender is None
    assert [m.medication_admin_id for m in rows["e1"].medications] == ["m3", "m1", "m2"]
    assert rows["e2"].patient is None and rows["e2"].medications == []


def test_billing_lines_add_up(spark):
    lines = {r.line: (r.row_count, float(r.amount)) for r in billing.billing_reconciliation(stays(spark)).collect()}
    assert lines == {"reported": (3, 32.5), "repeated_rows": (1, -10.0), "replaced_bills": (1, -10.0), "unread_amounts": (1, 1000.25),
                     "dropped_stays": (1, 7.0), "billed": (3, 1019.75)}
    nothing = billing.billing_reconciliation(stays(spark).limit(0)).collect()
    assert len(nothing) == 6 and all(r.row_count == 0 and r.amount == 0 for r in nothing)


def test_cost_of_a_month_follows_its_bills(spark):
    rows = {(r.admit_month.month, r.months_later): (r.encounters, r.total_cost and float(r.total_cost))
            for r in billing.cost_development(stays(spark)).collect()}
    assert rows == {(1, 0): (1, 10.0), (1, 1): (1, 10.0), (1, 2): (1, 12.5), (2, 0): (1, None), (2, 1): (1, None)}
