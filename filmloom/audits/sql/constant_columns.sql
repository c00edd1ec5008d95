-- uses: match_sources
UNPIVOT (SELECT count(DISTINCT [COLUMNS(* EXCLUDE (record_no, row_no))]) = 1 FROM match_sources)
ON *
INTO NAME column_name VALUE is_constant
