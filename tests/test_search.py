"""Directory search and detail plans against their reference SQL."""

from tendara.plans import search
from tendara.sources.tables import Tables
from tests.conftest import assert_same


def test_supplier_search(spark, sf001, duck):
    df = search.supplier_search(Tables(spark, sf001), pillar="valves", city="jubail")
    assert_same(df, duck, search.SUPPLIER_SEARCH_VALVES_JUBAIL_SQL)


def test_supplier_search_page_matches_positions(spark, sf001):
    t = Tables(spark, sf001)
    whole = {r.company_id: r.position for r in search.supplier_search(t, pillar="valves").collect()}
    page2 = search.supplier_search(t, pillar="valves", page=2, limit=5).collect()
    assert [r.position for r in page2] == list(range(6, 6 + len(page2)))
    assert all(whole[r.company_id] == r.position for r in page2)


def test_supplier_count(spark, sf001, duck):
    df = search.supplier_count(Tables(spark, sf001), tier="p2", emergency=True, search="valve")
    assert_same(df, duck, search.SUPPLIER_COUNT_P2_EMERGENCY_VALVE_SQL)


def test_supplier_detail(spark, sf001, duck):
    assert_same(search.supplier_detail(Tables(spark, sf001)), duck, search.SUPPLIER_DETAIL_SQL)


def test_owner_profile(spark, sf001, duck):
    assert_same(search.owner_profile(Tables(spark, sf001)), duck, search.OWNER_PROFILE_SQL)


def test_owner_certifications(spark, sf001, duck):
    assert_same(search.owner_certifications(Tables(spark, sf001)), duck,
                search.OWNER_CERTIFICATIONS_SQL)


def test_project_search(spark, sf001, duck):
    df = search.project_search(Tables(spark, sf001), sector="Oil & Gas", search="valves")
    assert_same(df, duck, search.PROJECT_SEARCH_OIL_GAS_VALVES_SQL)


def test_expert_search(spark, sf001, duck):
    t = Tables(spark, sf001)
    df = search.expert_search(t, specialization="valves", city="jubail", available=True, search="valve")
    assert df.count() > 0
    assert_same(df, duck, search.EXPERT_SEARCH_VALVES_JUBAIL_SQL)


def test_project_detail(spark, sf001, duck):
    assert_same(search.project_detail(Tables(spark, sf001)), duck, search.PROJECT_DETAIL_SQL)


def test_sector_stats(spark, sf001, duck):
    assert_same(search.sector_stats(Tables(spark, sf001)), duck, search.SECTOR_STATS_SQL)


def test_keys_restrict_to_the_same_rows(spark, sf001):
    from tendara.plans import accounts, rfq
    t = Tables(spark, sf001)
    some = t.companies.filter("type = 'supplier'").select("id").limit(7)
    ids = {r.id for r in some.collect()}
    whole = {r.company_id: r for r in search.supplier_detail(t).collect()}
    part = {r.company_id: r for r in search.supplier_detail(t, keys=some).collect()}
    assert part == {k: v for k, v in whole.items() if k in ids}
    rfq_ids = t.rfqs.select("id").limit(5)
    want = {r.rfq_id for r in rfq.rfq_detail(t).collect()} & {r.id for r in rfq_ids.collect()}
    assert {r.rfq_id for r in rfq.rfq_detail(t, keys=rfq_ids).collect()} == want
    subs = {r.company_id for r in accounts.current_subscription(t, keys=some).collect()}
    assert subs == ids
