"""Supplier entities and the import of the outreach list against plain models."""

from pyspark.sql import functions as F

from tendara.operators.components import smallest_reachable
from tendara.plans import directory
from tendara.sources.supplier_list import import_supplier_list, imported_suppliers
from tendara.sources.tables import Tables


def roots_of(links):
    """Smallest node of each node's component, by union-find."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in list(parent)}


def test_long_chains_and_stars_are_one_component(spark):
    # A chain whose numbers jump about, a star, two loops of one node and a pair.
    chain = [(i * 37 % 301, (i + 1) * 37 % 301) for i in range(300)]
    links = chain + [(1000, 1000 + i) for i in range(50)] + [(2000, 2000), (2001, 2001), (3001, 3000)]
    found = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: r for x, r in roots_of(links).items() if x != r}
    assert smallest_reachable(spark.createDataFrame([], "a long, b long")).count() == 0


def test_entities_equal_union_find(spark, sf001):
    t = Tables(spark, sf001)
    records = [("companies", r.id, r.name_en, r.city, r.website) for r in t.companies.filter("type = 'supplier'").collect()]
    records += [("supplier_outreach", str(r.no), r.company_name, r.city_region, r.website) for r in t.supplier_outreach.collect()]
    plain = lambda s: (s or "").strip().lower()
    links = []
    for source, record, name, city, site in records:
        node = (record, source)
        links.append((node, node))
        if plain(site).removeprefix("www."):
            links.append((node, ("~site", plain(site).removeprefix("www."))))
        if plain(name) and plain(city):
            links.append((node, ("~name", plain(name), plain(city))))
    roots = roots_of(links)
    sizes = {}
    for source, record, *_ in records:
        sizes[roots[record, source]] = sizes.get(roots[record, source], 0) + 1
    want = {(s, r, roots[r, s][0], sizes[roots[r, s]]) for s, r, *_ in records}
    entities = directory.resolve_supplier_entities(t)
    assert {tuple(r) for r in entities.collect()} == want and max(sizes.values()) > 1

    known = {e for s, _, e, _ in want if s == "companies"}
    new = {e for s, _, e, _ in want if s != "companies"} - known
    tables = import_supplier_list(t.supplier_outreach, directory.listed_without_account(entities))
    imported = imported_suppliers(tables).collect()
    assert len(imported) == len(new) == len({r.company_id for r in imported})
    assert directory.listed_with_account(entities).count() == sum(s != "companies" and e in known for s, _, e, _ in want)


def test_a_supplier_on_several_rows_is_imported_once(spark):
    # A made-up list.
    rows = spark.createDataFrame(
        [(2, "P2 — Global", "Pillar 3 — Machining & Repair", " Acme ", "ISO 9001|API 6D "),
         (1, "P1 — Saudi First", "Pillar 1 — Valves", "Acme", " API 6D | "), (3, "other", "unknown", "Solo", None),
         (4, "P1", "Pillar 2", " ", None), (5, "P1", "Pillar 2", "Has account", None)],
        "no long, priority_tier string, pillar string, company_name string, certifications string")
    for column in ("country", "specialization", "city_region", "website"):
        rows = rows.withColumn(column, F.lit(None).cast("string"))
    entities = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c")], "no long, entity_id string")
    found = {r.name_en: (r.priority_tier, r.pillars, r.certifications)
             for r in imported_suppliers(import_supplier_list(rows, entities)).collect()}
    assert found == {"Acme": ("P1", ["machining", "valves"], ["API 6D", "ISO 9001"]), "Solo": ("P1", [], [])}
