-- Table sizes after two appending loads and one replacing load.
-- uses: star_table_sizes
SELECT unnest([1, 2, 3]) AS run_no, table_name, unnest([1, 2, 1]) * row_count AS row_count
FROM star_table_sizes
