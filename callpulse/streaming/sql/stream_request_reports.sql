-- uses: request_trend_batch
SELECT * FROM request_trend_batch
