-- uses: current_sessions as scraping_sessions
-- uses: current_transaction_schedules as transaction_schedules
-- uses: current_shipment_schedules as shipment_schedules
-- uses: undated_fact_rows, events_facts_after_updates
SELECT * FROM undated_fact_rows UNION ALL SELECT 'events_facts', t::VARCHAR FROM events_facts_after_updates t
