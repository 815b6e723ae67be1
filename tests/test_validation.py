"""The catalogue run: verdicts equal those of the single rules, and critical failures are found per moment."""

from __future__ import annotations

from collections import defaultdict

from cadastra.plans import catalog, change_rules, rules


def test_catalogue_run(spark, small_dir):
    rows = rules.validate_registry(spark, small_dir).collect()
    failed = defaultdict(bool)
    for r in rows:
        failed[r.target_code, r.target_id, r.moment_code] |= r.severity_code == "critical" and r.vl is False
    assert any(failed.values()) and not all(failed.values())
    assert all(r.critical_failed == failed[r.target_code, r.target_id, r.moment_code] for r in rows)

    for rule_id, job in (("mortgage-value-check", rules.rule_service_mortgage_below_value),
                         ("ba_unit-has-caveat", change_rules.rule_right_not_blocked_by_caveat)):
        n_bindings = len({b for b in catalog.BINDINGS if b[0] == rule_id})
        expected = sorted([(r.target_id, str(r.vl)) for r in job(spark, small_dir).collect()] * n_bindings)
        assert sorted((r.target_id, str(r.vl)) for r in rows if r.rule_id == rule_id) == expected
