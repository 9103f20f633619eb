SELECT make_timestamp(epoch_us(created)) AS created, platform FROM platform_types
