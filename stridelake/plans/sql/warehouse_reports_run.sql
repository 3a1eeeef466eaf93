SELECT report_group, report_name, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'check', 'warehouse_validation_report', count(*), sum(observed)
    FROM {{warehouse_validation_report over landed_delivery}}
    UNION ALL SELECT 'check', 'duplicate_result_keys', count(*), sum(amount)
    FROM {{duplicate_result_keys over landed_delivery}}
    UNION ALL SELECT 'check', 'repeat_participants', count(*), sum(amount)
    FROM {{repeat_participants over landed_delivery}}
    UNION ALL SELECT 'check', 'event_editions', count(*), sum(dimension_rows + ids_in_year)
    FROM {{event_editions over landed_delivery}}
    UNION ALL SELECT 'check', 'mile_conversion_audit', count(*), sum(0)
    FROM {{mile_conversion_audit over landed_delivery}}
    UNION ALL SELECT 'check', 'reconcile_events_per_year', count(*), sum(silver_events + gold_events)
    FROM {{reconcile_events_per_year over landed_delivery}}
    UNION ALL SELECT 'check', 'reconcile_host_events', count(*), sum(event_names)
    FROM {{reconcile_host_events over landed_delivery}}
    UNION ALL SELECT 'dashboard', 'host_events_per_year', count(*), sum(event_names)
    FROM {{host_events_per_year over landed_delivery}}
    UNION ALL SELECT 'dashboard', 'new_events_since', count(*), sum(0)
    FROM {{new_events_since over landed_delivery}}
    UNION ALL SELECT 'dashboard', 'host_yearly_overview', count(*), sum(event_names + results + athletes)
    FROM {{host_yearly_overview over landed_delivery}}
    UNION ALL SELECT 'dashboard', 'host_top_events', count(*), sum(results + athletes + editions)
    FROM {{host_top_events over landed_delivery}}
    UNION ALL SELECT 'dashboard', 'host_age_gender_mix', count(*), sum(men + women + other_gender + results)
    FROM {{host_age_gender_mix over landed_delivery}}
) AS reports(report_group, report_name, row_count, total)
