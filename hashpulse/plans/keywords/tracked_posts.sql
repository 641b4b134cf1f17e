SELECT post_id, ts, text FROM trend_deliveries
