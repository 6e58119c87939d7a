-- uses: load_warehouse
SELECT * FROM load_warehouse
