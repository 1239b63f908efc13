"""The shared copy holds the same facts without identities."""

import hashlib
import hmac
import tempfile

from pyspark.sql import functions as F

from carestar import schemas
from carestar.plans import sharing

SECRET = "made up for the test"


def pseudonym(value):
    return value and hmac.new(SECRET.encode(), b"id:" + value.encode(), hashlib.sha256).hexdigest()


def test_copy_of_facts_without_ids_or_with_repeated_ones(spark):
    # Made-up tables: code A1 has 11 patients, B2 only 10 and stays without a patient.
    stays = [("e", key, 0, "A1") for key in range(11)] + [(f"s{key}", key, None, "B2") for key in range(10)]
    stays += [(None, None, 1, "B2"), ("e", None, 1, "B2"), ("t", 3, 1, None)]
    rows = {
        "dim_patient": [(f"p{key}", "F", None, " 02139", 95, key) for key in range(11)],
        "dim_provider": [(None, 0), ("d", 1)],
        "dim_diagnosis": [("A1", "General", 0), ("B2", "General", 1)],
        "dim_medication": [(0, "drug", "oral"), (1, None, None)],
        "fact_encounter": [(id_, patient, provider, 9, 10, 1, 24.0, None, code, 1) for id_, patient, provider, code in stays],
        "fact_medication_admin": [("m", "e", key, 0, 9, None, "oral", 1) for key in range(11)] + [(None, None, None, 1, 9, None, None, 1)]}
    tables = {name: spark.createDataFrame([dict(zip(schemas.WAREHOUSE_TABLES[name].fieldNames(), row, strict=True)) for row in some],
                                          schemas.WAREHOUSE_TABLES[name]) for name, some in rows.items()}
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    copy = sharing.deidentified_warehouse(spark, tables, tempfile.mkdtemp(prefix="shared-"), SECRET)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == held
    got = sharing.shared_encounters(copy).collect()
    names = {0: None, 1: pseudonym("d"), None: None}
    assert sorted(map(repr, [(r.encounter_id, r.patient_id, r.provider_id, r.zip3, r.diagnosis_code, r.admit_date is None) for r in got])) == sorted(
        repr((pseudonym(id_), patient if patient is None else pseudonym(f"p{patient}"), names[provider], None if patient is None else "021",
              "A1" if code == "A1" else None, patient is None)) for id_, patient, provider, code in stays)
    given = copy["fact_medication_admin"].collect()
    assert sorted((str(r.medication_admin_id), r.med_key) for r in given if r.med_key is not None) == [(pseudonym("m"), 0)] * 11
    assert [(r.medication_admin_id, r.encounter_id, r.admin_date_key) for r in given if r.med_key is None] == [(None, None, None)]


def test_facts_are_computed_once_to_be_written_in_another_order(spark):
    computed = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    facts = spark.range(100).select(F.sha2(F.col("id").cast("string"), 256).alias("encounter_id")).mapInPandas(seen, "encounter_id string")
    shuffled = sharing._shuffled(facts, "encounter_id").collect()
    assert len({r.encounter_id for r in shuffled}) == 100 and computed.value == 100
