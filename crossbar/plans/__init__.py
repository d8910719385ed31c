"""Jobs over the bar tables: functions of ``(spark, data_folder)`` returning a DataFrame."""
