-- uses: ssrt
SELECT worker_id, task, ssrt.ssrt AS value FROM ssrt
