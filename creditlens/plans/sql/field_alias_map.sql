-- One canonical name per alias, the entry with the highest seq winning.
SELECT alias, arg_max(canonical, seq) AS canonical FROM field_aliases GROUP BY alias
