FROM (${run_all_models}) WHERE user_id NOTNULL
