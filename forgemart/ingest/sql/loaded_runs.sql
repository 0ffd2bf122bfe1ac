-- uses: met_faults
SELECT batch_id, loaded_at AS fetched_at FROM fetch_runs ANTI JOIN met_faults USING (batch_id)
