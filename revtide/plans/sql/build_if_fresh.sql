SELECT * EXCLUDE (run_number) FROM {freshness_gated_build} WHERE run_number = 1
