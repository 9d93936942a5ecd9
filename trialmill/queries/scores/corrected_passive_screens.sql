FROM (VALUES ('WATT', 'feedback'), ('WATT', 'ITI'), ('CCTHot', 'feedback'), ('CCTHot', 'ITI'))
    screens(task, trial_id)
