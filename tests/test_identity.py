"""Person index against union-find over the same links."""

from medledger.plans.identity import MASTER_FIELDS, patient_identity_resolution, patient_master_records
from medledger.plans.silver import Silver


def union_find_persons(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_of = {}
    for r in rows:
        node = f"{r['hospital_source']}:{r['srcPatientID']}"
        parent.setdefault(node, node)
        keys = []
        if r["SSN"] is not None:
            keys.append(("ssn", r["SSN"]))
        fn, ln = r["FirstName"], r["LastName"]
        if r["DOB"] is not None and fn is not None and ln is not None:
            keys.append(("name", r["DOB"], fn.strip().lower(), ln.strip().lower()))
        for k in keys:
            if k in first_of:
                union(node, first_of[k])
            else:
                first_of[k] = node
    persons = {n: find(n) for n in parent}
    sizes = {}
    for root in persons.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {n: (root, sizes[root]) for n, root in persons.items()}


def test_person_index_matches_union_find(spark, sf001):
    patients = Silver(spark, sf001).patients
    rows = [r.asDict() for r in patients.where("is_current and srcPatientID is not null").collect()]
    want = union_find_persons(rows)
    got = {f"{r.hospital_source}:{r.srcPatientID}": (r.person_id, r.members)
           for r in patient_identity_resolution(patients).collect()}
    assert got == want
    assert any(m > 1 for _, m in got.values())


def test_long_chain_of_records_is_one_person(spark):
    # Invented edges: record k shares a key with record k + 1.
    from medledger.plans.identity import connected_labels

    nodes = spark.createDataFrame([(f"hos_a:{k:04d}",) for k in range(300)], "node string")
    edges = spark.createDataFrame([(f"hos_a:{k + d:04d}", f'{{"k":{k}}}') for k in range(299) for d in (0, 1)],
                                  "node string, block string")
    assert {r.label for r in connected_labels(nodes, edges).collect()} == {"hos_a:0000"}


def test_master_records_take_the_latest_filled_value(spark, tmp_path):
    # Invented people.
    rows = [("hos_a", "1", "Ann", "Lee", 5, None, "111", " x ", "", 10),
            ("hos_b", "7", " ", "Leigh", 5, "F", "222", "y", "  ", 20),
            ("hos_b", "8", "Anna", "Li", None, "M", None, "z", None, 20),
            ("hos_a", "2", "Bo", None, -3, None, None, None, "9", None)]
    schema = ("hospital_source string, srcPatientID string, FirstName string, LastName string, DOB long, Gender string,"
              " SSN string, Address string, PhoneNumber string, srcModifiedDate long")
    patients = spark.createDataFrame(rows, schema).selectExpr("*", "true as is_current")
    persons = spark.createDataFrame(
        [("hos_a", "1", "p"), ("hos_b", "7", "p"), ("hos_b", "8", "p"), ("hos_a", "2", "q")],
        "hospital_source string, srcPatientID string, person_id string")
    got = {tuple(r) for r in patient_master_records(patients, persons, str(tmp_path)).collect()}
    assert got == {("p", "Anna", "Leigh", 5, "F", "222", "y", None, 3, 2, True),
                   ("q", "Bo", None, -3, None, None, None, "9", 1, 1, False)}
    assert {r.srcPatientID for r in spark.read.parquet(f"{tmp_path}/ssn_conflicts").collect()} == {"1", "7", "8"}


def test_master_records_equal_a_plain_choice(spark, odd, tmp_path):
    patients = Silver(spark, odd).patients
    persons = patient_identity_resolution(patients)
    person_of = {(r.hospital_source, r.srcPatientID): r.person_id for r in persons.collect()}
    people = {}
    for r in patients.where("is_current and srcPatientID is not null").collect():
        people.setdefault(person_of[r.hospital_source, r.srcPatientID], []).append(r)
    want = {}
    for person, records in people.items():
        records.sort(key=lambda r: f"{r.hospital_source}:{r.srcPatientID}")
        records.sort(key=lambda r: (r.srcModifiedDate is not None, r.srcModifiedDate or 0), reverse=True)
        want[person] = [next((r[f] for r in records if r[f] is not None and str(r[f]).strip(" ")), None) for f in MASTER_FIELDS]
        want[person] += [len(records), len({r.hospital_source for r in records}),
                         len({r.SSN for r in records if r.SSN is not None}) > 1]
    got = {r.person_id: list(r)[1:] for r in patient_master_records(patients, persons, str(tmp_path)).collect()}
    assert got == want
