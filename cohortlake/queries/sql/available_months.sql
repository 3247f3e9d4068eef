select period_label, first_day, prior_label from @available_periods where grain = 'monthly'
