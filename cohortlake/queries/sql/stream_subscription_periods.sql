select *, timestamp '2026-02-18' between valid_from and valid_until as is_running from @subscription_periods
