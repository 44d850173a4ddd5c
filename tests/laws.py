"""Data-independent invariants for each query, as SQL that returns true or null when satisfied.

``result`` is the output of the query under test; other query outputs are referenced by name.
"""

INVARIANTS = {
    "cash_flow_rollup": """
        SELECT count(DISTINCT (txns, net)) = 1
        FROM (SELECT sum(txn_count) AS txns, sum(net_cash_flow) AS net FROM result GROUP BY grain)
    """,
    "cash_flow_without_transfers": """
        SELECT bool_and((r.total_income, r.total_spending) = (m.total_income, m.total_spending))
        FROM result r JOIN monthly_cash_flow m USING (holder_id, year, month)
        WHERE internal_count = 0
    """,
    "clipped_spend_baseline": """
        SELECT bool_and(removed_count = (
            SELECT count(*) FROM spending s
            WHERE (s.holder_id, s.txn_type) = (r.holder_id, r.txn_type) AND spend > largest_kept))
        FROM result r
    """,
    "credit_ratio": """
        SELECT bool_and(credit_ratio BETWEEN 0 AND 1 AND ratio_to_date BETWEEN 0 AND 1) FROM result
    """,
    "distinct_types": """
        SELECT sum(row_count) = (SELECT max(row_count) FROM profile_ledger) FROM result
    """,
    "fill_category_by_payee": """
        SELECT count(DISTINCT (payee, r.category)) = count(DISTINCT payee)
        FROM result r JOIN spending USING (entry_id) WHERE payee IS NOT NULL
    """,
    "gap_days": """
        SELECT bool_and(days = next_active - previous_active - 1)
        FROM (SELECT account_id, previous_active, next_active, count(DISTINCT gap_date) AS days
              FROM result GROUP BY ALL)
    """,
    "ledger_bounds": """
        SELECT sum(calendar_days) = (SELECT count(*) FROM rolling_daily_trend) FROM result
    """,
    "merge_card_pulls": """
        SELECT count(DISTINCT (account_id, txn_date))
               = count(DISTINCT (account_id, txn_date, pull_id))
        FROM result
    """,
    "monthly_cash_flow": """
        SELECT bool_and(net_cash_flow = total_income + total_spending) FROM result
    """,
    "monthly_spending_trend": """
        SELECT bool_and(changes = last - first)
        FROM (SELECT sum(spend_change) AS changes, arg_min(spend, month_start) AS first,
                     arg_max(spend, month_start) AS last
              FROM result GROUP BY holder_id)
    """,
    "page_extraction_audit": """
        SELECT bool_and(kept = CASE institution
            WHEN 'bank_a' THEN (SELECT count(*) FROM export_bank_a_statements)
            WHEN 'bank_b' THEN (SELECT count(*) FROM export_bank_b_statements)
            WHEN 'card' THEN (SELECT count(*) FROM export_card_statements) ELSE 0 END)
        FROM (SELECT institution, sum(kept_rows) AS kept FROM result GROUP BY institution)
    """,
    "payee_spelling_groups": """
        SELECT bool_and(b.canonical_payee IS NOT DISTINCT FROM a.canonical_payee)
        FROM result a LEFT JOIN result b ON a.canonical_payee = b.payee
    """,
    "peer_spending_rank": """
        SELECT bool_and(spends = shares AND lowest = 0)
        FROM (SELECT count(DISTINCT spend) AS spends, count(DISTINCT share_below) AS shares,
                     arg_min(share_below, spend) AS lowest
              FROM result GROUP BY category, month_start)
    """,
    "rolling_daily_trend": "SELECT bool_and(spend_7d BETWEEN spend AND spend_30d) FROM result",
    "seasonality": """
        SELECT bool_and(days = calendar_days)
        FROM (SELECT holder_id, sum(day_count) AS days FROM result GROUP BY holder_id, period_kind)
        JOIN ledger_bounds USING (holder_id)
    """,
    "spending_by_category": """
        SELECT bool_and(abs(shares - 1) < 1e-9)
        FROM (SELECT sum(share) AS shares FROM result GROUP BY holder_id)
    """,
    "spending_heatmap": "SELECT sum(total_spend) = (SELECT sum(spend) FROM spending) FROM result",
}
