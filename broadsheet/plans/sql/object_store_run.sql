SELECT * FROM ${bronze_to_silver_restart}
