"""Identity resolution: which records across systems belong to one person.

Nodes are student ids, normalised e-mail addresses, normalised logins, state
ids and the agency's student keys (socsec1).  A students row links its id,
e-mail, login and state id; an uploaded-list row links its student id and
e-mail (or login, for a value without '@'); an error row links its agency
key to its state id; application student ids are nodes too.  Clusters are
the connected components; each is named by its smallest student id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import email_login, norm_key, strip_text
from ..operators.graph import connected_components
from ..sources.tables import Tables

NODE_TYPES = ("student_id", "email", "login", "state_id", "socsec1")


def node_key(node_type: str, value: Column) -> Column:
    """Sortable key: student ids first, in numeric order, so a component's minimum is its smallest id."""
    if node_type == "student_id":
        return F.when(value.isNotNull(), F.concat(F.lit("0|"), F.lpad(value.cast("string"), 20, "0")))
    return F.when(value.isNotNull(), F.concat(F.lit(f"1|{node_type}|"), value))


def _pairs(df: DataFrame, *links: tuple[Column, Column]) -> DataFrame:
    """Every link of every row, in one pass over ``df``."""
    return df.select(F.inline(F.array(*(F.struct(a.alias("a"), b.alias("b")) for a, b in links)))).dropna()


def identity_graph(students: DataFrame, applications: DataFrame, uploaded_lists: DataFrame,
                   error_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): nodes (node, node_type, value), edges (a, b) between node keys."""
    sid = F.col("student_id")
    email = norm_key("email")
    login = F.coalesce(F.lower(strip_text("computing_id")), email_login(email))
    s = students.select(sid.alias("sid"), email.alias("email"), F.when(login != "", login).alias("login"),
                        strip_text("state_id").alias("state_id"))
    entry = norm_key("email")
    lst = uploaded_lists.select(sid.alias("sid"), F.when(entry.contains("@"), entry).alias("email"),
                                F.when(~entry.contains("@"), entry).alias("login"))
    err = error_rows.select(strip_text("socsec1").alias("socsec1"), strip_text("state_id").alias("state_id"))
    key = lambda node_type: node_key(node_type, F.col("sid" if node_type == "student_id" else node_type))
    edges = (_pairs(s, *((key("student_id"), key(t)) for t in ("email", "login", "state_id")))
             .union(_pairs(lst, *((key("student_id"), key(t)) for t in ("email", "login"))))
             .union(_pairs(err, (key("socsec1"), key("state_id")))))

    keys_of = lambda df, *types: df.select(F.explode(F.array(*map(key, types))).alias("node"))
    student = F.col("node").startswith("0|")
    nodes = (keys_of(s, "student_id", "email", "login", "state_id").union(keys_of(lst, "student_id", "email", "login"))
             .union(keys_of(applications.select(sid.alias("sid")), "student_id")).union(keys_of(err, "socsec1", "state_id"))
             .dropna().distinct()
             .select("node", F.when(student, "student_id").otherwise(F.split_part("node", F.lit("|"), F.lit(2))).alias("node_type"),
                     F.when(student, F.regexp_replace(F.substring("node", 3, 20), "^0+(?=.)", ""))
                     .otherwise(F.regexp_replace("node", r"(?s)^1\|[^|]*\|", "")).alias("value")))
    return nodes, edges


def identity_clusters(students: DataFrame, applications: DataFrame, uploaded_lists: DataFrame,
                      error_rows: DataFrame) -> DataFrame:
    """Every node with its cluster: the smallest student id in its component (null if none)."""
    nodes, edges = identity_graph(students, applications, uploaded_lists, error_rows)
    # Nodes without edges are their own component; looking for all nodes once, at the end, is enough.
    comp = connected_components(edges.select(F.col("a").alias("node")).limit(0), edges)
    component = F.coalesce("component", "node")
    cluster = F.when(component.startswith("0|"), F.substring(component, 3, 20).cast("bigint"))
    return (nodes.join(comp, "node", "left")
            .select("node_type", F.col("value").alias("node"), cluster.alias("cluster")))


def identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return identity_clusters(t.students, t.applications, t.uploaded_lists, t.error_rows)
