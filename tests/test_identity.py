"""Identity clusters checked against a union-find over the same edges, plus a hand-made case."""

from collections import Counter

from campuslens.plans import identity
from campuslens.sources.tables import Tables
from tests.oracle import rows_of


def union_find_clusters(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_clusters_match_union_find(spark, data_dirs):
    t = Tables(spark, data_dirs["odd"])
    nodes, edges = identity.identity_graph(t.students, t.applications, t.uploaded_lists, t.error_rows)
    node_rows = rows_of(nodes)
    roots = union_find_clusters({n for n, _, _ in node_rows}, rows_of(edges))
    want = Counter((typ, val, int(roots[key][2:]) if roots[key].startswith("0|") else None)
                   for key, typ, val in node_rows)
    got = Counter(rows_of(identity.identity_clusters(t.students, t.applications, t.uploaded_lists,
                                                     t.error_rows)))
    assert got == want
    assert len(got) == len({(a, b) for a, b, _ in got})


def test_clusters_small_case(spark):
    # made-up people: two student records share a state id; a list entry reaches one by login
    students = spark.createDataFrame(
        [(5, "ab1c", " AB1C@univ.example.edu ", "S1"), (3, None, "zz9@univ.example.edu", "S1"),
         (9, "qq2", None, None)],
        "student_id long, computing_id string, email string, state_id string")
    apps = spark.createDataFrame([(11,)], "student_id long")
    lists = spark.createDataFrame([(None, "QQ2 "), (None, "nobody@x.org")], "student_id long, email string")
    errors = spark.createDataFrame([("900", "S1"), ("901", None)], "socsec1 string, state_id string")
    got = {(t, n): c for t, n, c in rows_of(identity.identity_clusters(students, apps, lists, errors))}
    assert got[("email", "ab1c@univ.example.edu")] == 3
    assert got[("socsec1", "900")] == 3 and got[("login", "qq2")] == 9
    assert got[("student_id", "11")] == 11 and got[("email", "nobody@x.org")] is None
    assert got[("socsec1", "901")] is None


def test_long_chain_converges_in_few_rounds(spark, monkeypatch):
    from campuslens.operators.graph import connected_components
    n = 200
    keys = [f"n{i:04d}" for i in range(n)]
    nodes = spark.createDataFrame([(k,) for k in keys], "node string")
    edges = spark.createDataFrame([(keys[i], keys[i + 1]) for i in range(n - 1)], "a string, b string")
    rounds, is_empty = [], type(nodes).isEmpty  # asked once a round
    monkeypatch.setattr(type(nodes), "isEmpty", lambda df: rounds.append(1) or is_empty(df))
    out = dict(rows_of(connected_components(nodes, edges)))
    assert set(out.values()) == {"n0000"} and len(out) == n
    assert 1 < len(rounds) <= 20


def test_nodes_joined_at_once_are_not_followed_further(spark, monkeypatch):
    from campuslens.operators.graph import connected_components
    edges = spark.createDataFrame([(f"a{i:03d}", f"b{i:03d}-{k}") for i in range(100) for k in range(3)], "a string, b string")
    written, checkpoint = [], type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda df: written.append(checkpoint(df)) or written[-1])
    out = dict(rows_of(connected_components(edges.select(edges.a.alias("node")), edges)))
    assert len(out) == 400 and all(component == f"a{node[1:4]}" for node, component in out.items())
    assert sum(df.count() for df in written) == 600 + 400  # edges in both directions and one label for each node
