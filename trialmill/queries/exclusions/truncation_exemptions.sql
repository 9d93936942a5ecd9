SELECT unnest(['CCTHot', 'discountFix']) AS task
