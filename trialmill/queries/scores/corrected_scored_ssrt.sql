-- uses: ssrt
SELECT worker_id, task, ssrt_replaced AS value FROM ssrt
