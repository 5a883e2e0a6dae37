-- The attempts behind every curve: which curve, its axis, the segment and the bucket. A part
-- subdivides a segment, by channel, by as-of date or by slice of the facts.
-- uses: attempt_facts, unique_attempt_facts, distinct_dials, curve_segments
SELECT 'depth' AS curve, 'depth' AS axis, segment, NULL::TEXT AS part, n_tentativa AS bucket,
    id_lead, is_connect
FROM attempt_facts JOIN curve_segments ON product = planning_cluster
UNION ALL
SELECT 'channel', 'depth', planning_cluster, company_report_origin, n_tentativa, id_lead, is_connect
FROM attempt_facts
WHERE id_lead NOTNULL AND planning_cluster <> 'Manual'
UNION ALL
SELECT 'history', 'depth', segment, sunday::DATE::TEXT, n_tentativa, id_lead, is_connect
FROM unique_attempt_facts
JOIN curve_segments ON product = planning_cluster
JOIN generate_series(DATE '2025-10-05', DATE '2026-01-11', INTERVAL 7 DAY) AS weeks(sunday)
    ON call_date <= sunday
UNION ALL
SELECT 'age', 'age', segment, NULL,
    (call_date - timezone('America/Sao_Paulo', ts_imported)::DATE)::INT, id_lead, is_connect
FROM attempt_facts JOIN curve_segments ON product = planning_cluster
UNION ALL
SELECT 'age_at_call', 'age', segment, NULL,
    (call_date - (
        SELECT timezone('America/Sao_Paulo', max(ts_imported))::DATE FROM mailing AS m
        WHERE m.id_lead = d.id_lead AND m.id_campaign = d.id_campaign AND ts_imported <= ts_started
    ))::INT,
    id_lead, is_connect
FROM distinct_dials AS d JOIN curve_segments ON product = macro_product
UNION ALL
SELECT 'recut_' || axis, axis, segment, part,
    if(axis = 'depth', n_tentativa, (call_date - timezone('America/Sao_Paulo', ts_imported)::DATE)::INT),
    id_lead, is_connect
FROM (
    SELECT *, unnest([
        if(call_date >= '2025-11-15', 'since:2025-11-15', NULL),
        'month:' || strftime(call_date, '%Y-%m'),
        'campaign:' || id_campaign
    ]) AS part
    FROM (SELECT *, unnest(['depth', 'age']) AS axis FROM attempt_facts)
)
JOIN curve_segments ON product = planning_cluster
WHERE part NOTNULL
