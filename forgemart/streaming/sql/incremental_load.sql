-- uses: load_raw
SELECT * FROM load_raw
