SELECT run_id, state.result_state, state.life_cycle_state, state.state_message FROM raw_job_runs
