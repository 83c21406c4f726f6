-- uses: current_sessions as scraping_sessions
-- uses: current_transaction_schedules as transaction_schedules
-- uses: current_shipment_schedules as shipment_schedules
-- uses: search_engine_facts
SELECT * FROM search_engine_facts
