SELECT * EXCLUDE (next_ts) FROM ${state_at_each_moment} WHERE next_ts IS NULL
