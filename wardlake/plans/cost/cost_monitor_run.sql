SELECT 'today' AS section, NULL::VARCHAR AS warehouse_name, * FROM (${daily_cost_total})
UNION ALL BY NAME SELECT 'week' AS section, * FROM (${warehouse_daily_costs})
UNION ALL BY NAME SELECT 'spike' AS section, * FROM (${cost_spikes})
