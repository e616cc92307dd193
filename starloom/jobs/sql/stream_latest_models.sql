SELECT * FROM @stage_models
